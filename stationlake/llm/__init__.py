"""Training-data operators: filters, scores, joins and mixes over documents and web pages."""
