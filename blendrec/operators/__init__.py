"""DataFrame-to-DataFrame operators of the recommender and its data checks."""
