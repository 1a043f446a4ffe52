"""State persisted across jobs: the training table, the metrics log and token counts."""
