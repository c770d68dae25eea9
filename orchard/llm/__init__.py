"""Operators for preparing language-model training data: tokenising, counting, storing and
packing tokens, chat formatting, quality filtering, de-duplication and web archives."""
