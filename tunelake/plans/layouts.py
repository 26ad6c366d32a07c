"""How stored tables lie in their folders, and the rules that every write of them must fulfil."""

from __future__ import annotations

from typing import NamedTuple


class Layout(NamedTuple):
    part: str | None = None  # SQL expression whose value names the part a row belongs to
    order: tuple[str, ...] = ()  # order of rows within a file
    required: tuple[str, ...] = ()  # columns without NULL
    key: tuple[str, ...] = ()  # columns whose values occur once; a key lies in one part


#: Artists are dealt to parts by a hash, so that a batch rewrites only some of them.
BY_ARTIST = "pmod(xxhash64(artist_id), 16)"

LAYOUTS = {
    "play_log": Layout("played_date_utc", ("played_at_utc",),
                       ("user_id", "played_at_utc", "played_date_utc", "song_name", "artist_name"), ("user_id", "played_at_utc")),
    "genre_store": Layout(BY_ARTIST, ("artist_id",), ("artist_id", "artist_name"), ("artist_id",)),
    "saved_genre_store": Layout(BY_ARTIST, ("artist_id",), ("artist_id", "artist_name"), ("artist_id",)),
    "image_store": Layout(BY_ARTIST, ("artist_id",), ("artist_id",), ("artist_id",)),
    "artist_fetch_times": Layout(BY_ARTIST, ("artist_id",)),
    "daily_totals": Layout("played_date_local", ("user_id",)),
}
