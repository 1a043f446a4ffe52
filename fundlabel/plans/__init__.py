"""End-to-end workflows: batch jobs, upload scoring, retraining and the model study."""
