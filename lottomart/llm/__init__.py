"""Operations for preparing text corpora: duplicates, quality, secrets, tokenising, packing and search."""
