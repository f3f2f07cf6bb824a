"""Feature transformers that are fitted on training data and applied to any data without refitting."""
