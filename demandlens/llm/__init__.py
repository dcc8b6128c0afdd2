"""Operators for preparing and measuring text corpora that language models train on."""
