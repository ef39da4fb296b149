"""Song, artist and search dimensions: ragged song-to-artist lines, searched
songs, and the joins that turn them into creator accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.parse import before_colon, decimal_int, positive_int, strict_json_text


def song_artist_fields(song_artists: DataFrame) -> DataFrame:
    """(songid, pos, artistid) from lines whose songid is a positive decimal
    integer; pos is the 1-based tab field index, artistid the positive
    integer before the field's first ':'. Repeated lines give one row."""
    songs = song_artists.select(decimal_int("songid").alias("songid"), "artists_info").where(F.col("songid") > 0)
    fields = songs.select(
        "songid", F.posexplode(F.split(F.coalesce("artists_info", F.lit("")), "\t")).alias("_p", "field")
    )
    return fields.select(
        "songid", (F.col("_p") + 1).cast("int").alias("pos"), positive_int(before_colon("field")).alias("artistid")
    ).where(F.col("artistid").isNotNull()).distinct()


def artist_account_map(artists: DataFrame) -> DataFrame:
    """artistid -> account userid (as creatorid)."""
    return artists.where(F.col("artistid").isNotNull()).select("artistid", F.col("userid").alias("creatorid"))


def song_creators(song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """(songid, pos, artistid, creatorid): each song's artists mapped to their
    accounts; artists without an account drop."""
    return song_artist_fields(song_artists).join(artist_account_map(artists), "artistid").select(
        "songid", "pos", "artistid", "creatorid"
    )


def searched_songs(search_log: DataFrame) -> DataFrame:
    """(userid, songid) per search row about a song: the first key of the
    q.song object as written, when it is a decimal integer of two or more
    digits. Invalid JSON, video searches and empty objects give nothing."""
    keys = F.json_object_keys(F.get_json_object(F.col("songinfo"), "$.q.song"))
    first = F.get(keys, 0)
    strict = search_log.where(strict_json_text("songinfo"))
    return strict.select(decimal_int("userid").alias("userid"), first.alias("k")).where(
        (F.col("userid") > 0) & (F.length("k") > 1)
    ).select("userid", decimal_int("k").alias("songid")).where(F.col("songid").isNotNull())


def searched_creators(search_log: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """(userid, friendid, artistid, songid): the account of the first artist
    of each searched song; repeated searches stay repeated."""
    first_artist = song_artist_fields(song_artists).where(F.col("pos") == 1).select("songid", "artistid")
    return searched_songs(search_log).join(first_artist, "songid").join(
        artist_account_map(artists).withColumnRenamed("creatorid", "friendid"), "artistid"
    ).select("userid", "friendid", "artistid", "songid")


def local_song_creators(local_songs: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (userid, friendid): accounts of the artists, in any place, of songs that the user keeps
    as files. File names and other entries that are no positive song id give nothing."""
    kept = local_songs.select("userid", decimal_int("songid").alias("songid")).where(F.col("songid") > 0)
    return kept.join(song_creators(song_artists, artists), "songid").select(
        "userid", F.col("creatorid").alias("friendid")).distinct()
