"""Readers and writers: Parquet tables, line files, LIBSVM, labelled points, mail."""
