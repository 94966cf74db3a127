"""Landed league-feed payloads: declared nested schemas, classification and parsing.

A payload is one fetched response body stored as JSON text.  Bodies are
checked once (is it a JSON object, does it carry its endpoint's top-level
field) and only accepted bodies are parsed under the endpoint's declared
schema, on the executors, next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I = T.StringType(), T.DoubleType(), T.IntegerType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


TEAM = _struct(id=S, abbreviation=S, displayName=S, shortDisplayName=S, location=S, name=S, color=S,
               logos=T.ArrayType(_struct(href=S)))
TEAMS_BODY = _struct(sports=T.ArrayType(_struct(
    name=S, leagues=T.ArrayType(_struct(id=S, teams=T.ArrayType(_struct(team=TEAM)))))))

STAT = _struct(name=S, value=D)
ENTRY = _struct(team=_struct(id=S, abbreviation=S), stats=T.ArrayType(STAT))
STANDINGS_BODY = _struct(children=T.ArrayType(_struct(
    name=S, children=T.ArrayType(_struct(name=S, standings=_struct(entries=T.ArrayType(ENTRY)))))))

ATHLETE = _struct(id=S, fullName=S, position=_struct(abbreviation=S), jersey=S, age=I,
                  experience=_struct(years=I), college=_struct(name=S))
ROSTER_BODY = _struct(team=_struct(id=S), athletes=T.ArrayType(_struct(position=S, items=T.ArrayType(ATHLETE))))

SIMPLE_ROSTER_BODY = _struct(team=S, season=I, players=T.ArrayType(_struct(
    name=S, position=S, age=I, stats=_struct(ppg=D, rpg=D, apg=D, per=D))))

SEASON_BOARD_BODY = _struct(raw=_struct(
    games=T.ArrayType(_struct(season=S, opponent=S, attendance=T.LongType(), capacity_pct=D)),
    tickets=T.ArrayType(_struct(season=S, tier=S, revenue=D)),
    gameday=T.ArrayType(_struct(season=S, category=S, revenue=D))))

# Endpoint → (required top-level field, declared body schema).
ENDPOINTS: dict[str, tuple[str, T.StructType]] = {
    "teams": ("sports", TEAMS_BODY),
    "standings": ("children", STANDINGS_BODY),
    "roster": ("athletes", ROSTER_BODY),
    "simple_roster": ("players", SIMPLE_ROSTER_BODY),
    "season_board": ("raw", SEASON_BOARD_BODY),
}


BY_ENDPOINT = "laid_out_by"  # the column that divides a written payload table into folders


def required_field() -> Column:
    """The top-level field each endpoint's body must carry (NULL for unknown endpoints)."""
    return F.create_map(*[x for ep, (field, _) in ENDPOINTS.items() for x in (F.lit(ep), F.lit(field))])[
        F.col("endpoint")]


def is_one_object(body: str) -> Column:
    """Whether a text is a JSON object with nothing after it.

    The object's keys can be read even where more text follows; as the only
    element of an array it is valid JSON of length one only without that.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def classify(payloads: DataFrame) -> DataFrame:
    """Adds ``accepted`` and ``reason`` (NULL when accepted).

    A body must be one JSON object and nothing else: truncated text, arrays,
    scalars, junk, and text after the object are rejected.
    """
    keys = F.when(is_one_object("body"), F.json_object_keys("body"))
    field = required_field()
    reason = (F.when(keys.isNull(), F.lit("not a JSON object"))
              .when(field.isNull(), F.concat(F.lit("unknown endpoint "), F.col("endpoint")))
              .when(~F.array_contains(keys, field), F.concat(F.lit("missing top-level field "), field)))
    return payloads.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def request_key() -> list[str]:
    return ["endpoint", "league_id", "request_team_id"]


def latest_status(classified: DataFrame) -> DataFrame:
    """Adds ``status``: the latest accepted payload of each request is 'current'.

    The latest (fetched_at, payload_id) per request is found with a partial
    aggregation and joined back null-safely on the request key, so a request
    fetched very many times never lands in a single window partition.
    """
    accepted = classified.where("accepted")
    newest = accepted.groupBy(*request_key()).agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("_newest"))
    cond = [classified[k].eqNullSafe(newest[k]) for k in request_key()]
    joined = classified.join(newest, cond, "left").select(classified["*"], newest["_newest"])
    mine = F.struct(F.col("fetched_at"), F.col("payload_id"))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(mine == F.col("_newest"), F.lit("current")).otherwise(F.lit("superseded")))
    return joined.withColumn("status", status).drop("_newest")


def parse_body(current: DataFrame, endpoint: str) -> DataFrame:
    """Current payloads of one endpoint with ``doc`` parsed under its declared schema."""
    _, schema = ENDPOINTS[endpoint]
    rows = current.where(F.col("endpoint") == endpoint)
    if BY_ENDPOINT in current.columns:  # other endpoints' files are not opened
        rows = rows.where(F.col(BY_ENDPOINT) == endpoint)
    return rows.withColumn("doc", F.from_json("body", schema))
