"""Air traffic models, each trained on aggregates of the segments before a cutoff date and applied to later ones."""
