"""Text operators for building training corpora: cleaning, deduplication, packing, sharding and archiving."""
