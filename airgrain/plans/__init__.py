"""Models of the warehouse (staging, dimensions, fact, mart) and the runs that build them."""
