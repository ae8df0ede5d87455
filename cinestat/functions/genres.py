"""Genre labels in flag order.

A movie line carries nineteen indicator flags; flag ``i`` set to exactly 1
means the movie has genre ``i``.
"""

from __future__ import annotations

N_GENRES = 19

# The nineteen genre labels in flag order, spelled as in the catalog's genre list.
CATALOG_GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# The same labels as the original document exporter spelled them; only
# positions 4 and 16 differ.
COMPAT_GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci-Fi", "Thrille", "War", "Western",
]
