"""Genre lists: pipe-separated names such as ``Comedy|Drama``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre names the dataset documents, plus the marker for an empty list.
GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)
NO_GENRES = "(no genres listed)"


def genre_elements(genres: Column | str) -> Column:
    """The list split at every '|', keeping empty elements; NULL stays NULL."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, r"\|", -1)


def real_genres(genres: Column | str) -> Column:
    """Elements that name a genre: without the empty-list marker and empty strings."""
    return F.filter(genre_elements(genres),
                    lambda x: (x != F.lit("")) & (x != F.lit(NO_GENRES)))


def is_valid_genre_list(genres: Column | str) -> Column:
    """True when every element is a documented genre, or the list is just the marker."""
    parts = genre_elements(genres)
    allowed = F.array(*[F.lit(g) for g in GENRES + (NO_GENRES,)])
    all_known = F.size(F.array_except(parts, allowed)) == 0
    marker_alone = ~F.array_contains(parts, NO_GENRES) | (F.size(parts) == 1)
    return F.coalesce(all_known & marker_alone, F.lit(False))
