"""Reading the review tables, JSON documents and stored models; writing results."""
