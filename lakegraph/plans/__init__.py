"""Jobs over source extracts: each takes (spark, source_dir) or a store and composes operators."""
