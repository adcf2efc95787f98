"""Operators for preparing text corpora: archiving, filtering, de-duplication, search, mixing
and sharding.  Each module holds one operator and the job that applies it to whole tables."""
