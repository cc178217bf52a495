"""Training-data operators over document and web-page tables."""
