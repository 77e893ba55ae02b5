"""Preparation of text corpora for model training: filtering, deduplication,
decontamination, scoring, token encoding and sharding, each as a Spark job."""
