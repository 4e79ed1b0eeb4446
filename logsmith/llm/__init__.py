"""Training-data operators: cleaning, de-duplication, scoring and packing of documents.

Each module holds one operator; ``queries`` applies them to stored tables.
"""
