"""Film cleanings, analyses and the end-to-end reports built from them."""
