"""The warehouse loads and the reports built on them."""
