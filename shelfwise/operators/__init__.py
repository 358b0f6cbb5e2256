"""DataFrame transformations for the recommender, applied to all customers in batch."""
