"""Column functions: typing of log text, tokenizers, time and JSON helpers."""
