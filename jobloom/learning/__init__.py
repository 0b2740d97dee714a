"""Machine learning models and data mining jobs built on the stored postings."""
