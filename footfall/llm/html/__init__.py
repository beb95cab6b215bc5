"""Main-text extraction: split a page into text blocks and classify each in context with a bidirectional LSTM."""
