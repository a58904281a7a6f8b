"""Encode, count and measure texts with public tokenizers. No tokenizer is ever trained here."""
