"""Quality rules whose cutoffs carry a guarantee against rejecting good documents. Built-in functions only."""
