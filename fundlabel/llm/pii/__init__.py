"""PII detection and redaction using regex patterns, plus a trained semi-Markov CRF for what they miss."""
