"""Preparing text corpora for language-model training: filters, deduplication, retrieval
and packing over tables of documents, pages, embeddings and conversations."""
