"""Align the output of two tokenizers by byte offset and count aligned token id pairs across a corpus."""
