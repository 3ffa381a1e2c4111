"""Readers and writers: input tables, FASTA folders, saved datasets and incremental stores."""
