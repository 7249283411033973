"""Readers and writers: landed tables, feed documents, page fetches, batches."""
