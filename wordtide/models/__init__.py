"""Models trained on word counts: topic classification, clustering, topic modeling and word embeddings."""
