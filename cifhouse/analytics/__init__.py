"""Reports and models built on the bronze tables and pipeline stage timings."""
