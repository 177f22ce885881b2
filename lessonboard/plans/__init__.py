"""End-to-end jobs: from the exported tabs to stored, query-ready tables."""
