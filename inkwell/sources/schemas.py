"""Declared schemas of the raw catalog entities and streams.

Raw entities arrive as JSON lines (or parquet written from them) in which a
language-keyed object is a wide struct with one nullable field per language
code.  Declaring the schema avoids an inference pass over the data and pins
the column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Language codes that appear as fields of title, description and altTitles.
LANGUAGE_CODES = [
    "en", "ja", "ja-ro", "ko", "ko-ro", "zh", "zh-hk", "zh-ro", "es-la", "fr",
    "pt-br", "ru", "id", "th", "vi", "de", "it", "pl", "tr", "ar",
]

# External link keys of an item's links object.
LINK_KEYS = ["al", "ap", "bw", "kt", "mu", "nu", "amz", "cdj", "ebj", "mal", "raw", "engtl"]

# Tag groups of the tag vocabulary.
TAG_GROUPS = ["genre", "theme", "format", "content"]

S, L, B = T.StringType(), T.LongType(), T.BooleanType()


def _wide(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, S) for k in keys])


LANG_STRUCT = _wide(LANGUAGE_CODES)

TAG = T.StructType([
    T.StructField("id", S),
    T.StructField("type", S),
    T.StructField("relationships", T.ArrayType(S)),
    T.StructField("attributes", T.StructType([
        T.StructField("group", S),
        T.StructField("name", T.StructType([T.StructField("en", S)])),
        T.StructField("version", L),
    ])),
])

MANGA = T.StructType([
    T.StructField("id", S),
    T.StructField("type", S),
    T.StructField("relationships", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("related", S), T.StructField("type", S)]))),
    T.StructField("attributes", T.StructType([
        T.StructField("title", LANG_STRUCT),
        T.StructField("altTitles", T.ArrayType(LANG_STRUCT)),
        T.StructField("description", LANG_STRUCT),
        T.StructField("links", _wide(LINK_KEYS)),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("availableTranslatedLanguages", T.ArrayType(S)),
        T.StructField("originalLanguage", S),
        T.StructField("contentRating", S),
        T.StructField("publicationDemographic", S),
        T.StructField("state", S),
        T.StructField("status", S),
        T.StructField("lastChapter", S),
        T.StructField("lastVolume", S),
        T.StructField("latestUploadedChapter", S),
        T.StructField("chapterNumbersResetOnNewVolume", B),
        T.StructField("isLocked", B),
        T.StructField("createdAt", S),
        T.StructField("updatedAt", S),
        T.StructField("version", L),
        T.StructField("year", L),
    ])),
])

ID_TYPE = T.ArrayType(T.StructType([T.StructField("id", S), T.StructField("type", S)]))

CHAPTER = T.StructType([
    T.StructField("id", S),
    T.StructField("type", S),
    T.StructField("relationships", ID_TYPE),
    T.StructField("attributes", T.StructType([
        T.StructField("volume", S),
        T.StructField("chapter", S),
        T.StructField("title", S),
        T.StructField("translatedLanguage", S),
        T.StructField("externalUrl", S),
        T.StructField("publishAt", S),
        T.StructField("readableAt", S),
        T.StructField("createdAt", S),
        T.StructField("updatedAt", S),
        T.StructField("pages", L),
        T.StructField("version", L),
    ])),
])

GROUP_ATTRIBUTES = T.StructType([
    T.StructField("name", S),
    T.StructField("altNames", T.ArrayType(T.StructType([T.StructField("en", S)]))),
    T.StructField("description", S),
    T.StructField("focusedLanguages", T.ArrayType(S)),
    T.StructField("inactive", B),
    T.StructField("locked", B),
    T.StructField("official", B),
    T.StructField("verified", B),
    T.StructField("contactEmail", S),
    T.StructField("discord", S),
    T.StructField("ircChannel", S),
    T.StructField("ircServer", S),
    T.StructField("mangaUpdates", S),
    T.StructField("twitter", S),
    T.StructField("website", S),
    T.StructField("publishDelay", S),
    T.StructField("createdAt", S),
    T.StructField("updatedAt", S),
    T.StructField("version", L),
])

SCAN_GROUP = T.StructType([
    T.StructField("id", S),
    T.StructField("type", S),
    T.StructField("relationships", ID_TYPE),
    T.StructField("attributes", GROUP_ATTRIBUTES),
])

TS = T.TimestampType()

GROUP_RESPONSES = T.StructType([
    T.StructField("response_id", L),
    T.StructField("requested_at", TS),
    T.StructField("url", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

MANGA_UPDATES = T.StructType([
    T.StructField("update_id", L),
    T.StructField("manga_id", S),
    T.StructField("chapter_id", S),
    T.StructField("translated_language", S),
    T.StructField("updated_at", TS),
    T.StructField("received_at", TS),
])

LIBRARY_EDITS = T.StructType([
    T.StructField("edit_id", L),
    T.StructField("user_id", L),
    T.StructField("manga_id", S),
    T.StructField("action", S),
    T.StructField("edited_at", TS),
    T.StructField("received_at", TS),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", L),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "manga": MANGA,
    "chapter": CHAPTER,
    "scan_group": SCAN_GROUP,
    "group_responses": GROUP_RESPONSES,
    "manga_updates": MANGA_UPDATES,
    "library_edits": LIBRARY_EDITS,
    "embeddings": EMBEDDINGS,
}
