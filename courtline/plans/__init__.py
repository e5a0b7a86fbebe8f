"""Jobs over tables: curation, serving queries, page extraction, monitoring and refresh runs."""
