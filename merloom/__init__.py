"""K-mer counting and TF-IDF for sequence collections, on Apache Spark."""
