"""Column functions: Unicode normalisation, record keys, URLs and text."""
