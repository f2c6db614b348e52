"""Readers: text lines and their numbers, count files, and the Parquet tables of a data folder."""
