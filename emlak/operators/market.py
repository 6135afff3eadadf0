"""The housing market from listings: homes posted again, comparable listings, prices by month and a price index."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emlak.config import CleaningConfig
from emlak.operators.cleaning import DEFAULT_CLEANING
from emlak.operators.groups import linked_groups
from emlak.operators.history import latest_captures, month_of, valid_listings
from emlak.sources.tables import written

#: What makes two listings the same home, apart from time and price.
HOME = ("il", "ilce", "oda", "m2", "binaYasi")
#: A home is posted again so many days after it was last seen at most, at a price that differs by this share at most.
RELIST_DAYS = 90
RELIST_PRICE = 0.1
DAY = 86_400_000_000  # in microseconds
PAIRS_AT_ONCE = 2_000_000

COMPARABLES = 5
#: Listings of whole groups that a task takes together, and points whose neighbours it looks for at a time.
LISTINGS_AT_ONCE = COMPARED_AT_ONCE = 100_000

#: A listing not seen for so many days before the newest capture counts as gone.
GONE_DAYS = 60


def _joined(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a and b, pair by pair; `first` has each item's group, named after its first item."""
    while True:
        x, y = first[a], first[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first[:] = first[first]


def reposted_groups(home: np.ndarray, posted: np.ndarray, seen: np.ndarray, price: np.ndarray) -> np.ndarray:
    """For listings in order of `home` and `posted`, the place of the first one that each is linked to, directly or through others.

    Pairs are looked at PAIRS_AT_ONCE or so at a time, and none is kept.
    """
    times = np.unique(posted)
    key = home * (len(times) + 1) + np.searchsorted(times, posted)
    start, end = (np.searchsorted(key, home * (len(times) + 1) + np.searchsorted(times, t, side="right")) for t in (seen, seen + RELIST_DAYS * DAY))
    count = end - start
    before = np.cumsum(count) - count
    first, at = np.arange(len(home)), 0
    while at < len(home):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE)))
        a = np.repeat(np.arange(at, to), count[at:to])
        b = start[a] + np.arange(len(a)) - (before[a] - before[at])
        # Whole numbers, so that a difference of exactly the bound counts.
        near = np.abs(price[a] - price[b]) * round(1 / RELIST_PRICE) <= np.maximum(price[a], price[b])
        _joined(first, a[near], b[near])
        at = to
    return first


def _whole_groups(batches: Iterator[pa.RecordBatch], by: Sequence[str], least: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups, about `least` rows or more at a time, with each row's group numbered in order. Rows come sorted by `by`."""

    def numbered(rows: pa.Table) -> np.ndarray:
        new = np.zeros(len(rows), dtype=np.int64)
        for c in by:
            values = rows.column(c).combine_chunks()
            new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        return np.cumsum(new)

    held: list[pa.RecordBatch] = []
    n, enough = 0, least
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < enough:
            continue
        rows = pa.Table.from_batches(held)
        group = numbered(rows)
        # The last group may go on in the next batch.
        whole = int(np.searchsorted(group, group[-1]))
        if whole:
            yield rows.slice(0, whole), group[:whole]
            held, n = rows.slice(whole).to_batches(), n - whole
        enough = max(least, 2 * n)
    if n:
        rows = pa.Table.from_batches(held)
        yield rows, numbered(rows)


def _reposted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each listing to the first one of its group, in a partition sorted by HOME and time of posting."""
    for rows, home in _whole_groups(batches, HOME):
        item, *values = (rows.column(c).to_numpy() for c in ("item", "posted", "seen", "fiyat"))
        first = reposted_groups(home, *(v.astype(np.int64) for v in values))
        later = np.flatnonzero(first != np.arange(len(first)))
        yield pa.RecordBatch.from_arrays([pa.array(item[later]), pa.array(item[first[later]])], names=["a", "b"])


def relisted_homes(captures: DataFrame, work_dir: str, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Postings of homes that were taken offline and posted again under another id: (home_id, _id, posting, ilan_tarihi, fiyat).

    `captures` holds each listing's latest capture. A listing follows another one if both agree
    in HOME, it was posted after the other was last seen, and price and time lie within bounds.
    Postings linked directly or through others are one home, named after its first one.

    The more listings there are, the more follow each one. So links aren't listed: listings that agree
    in HOME meet once, in order of time, and each gives one link at most, to the first of its group.
    """
    listings = written(
        valid_listings(captures, config, keep=("_id", "binaYasi", "ilan_tarihi", "scraped_at")).select(
            F.monotonically_increasing_id().alias("item"), "_id", *HOME, "fiyat", "ilan_tarihi", "scraped_at"
        ),
        f"{work_dir}/listings",
    )
    times = F.unix_micros("ilan_tarihi").alias("posted"), F.unix_micros("scraped_at").alias("seen")
    met = listings.select("item", *HOME, "fiyat", *times).repartition(*HOME).sortWithinPartitions(*HOME, "posted")
    homes = linked_groups(met.mapInArrow(_reposted, "a long, b long"), f"{work_dir}/homes")
    postings = Window.partitionBy("first").orderBy("ilan_tarihi", "_id")
    return homes.join(listings, "item").select(
        F.first("_id").over(postings).alias("home_id"), "_id", F.row_number().over(postings).cast("long").alias("posting"), "ilan_tarihi", "fiyat"
    )


#: What comparable listings have in common.
ALIKE = ("il", "ilce", "oda")
_POINT = "il string, ilce string, oda string, m2 int, binaYasi int, nearest array<struct<place: int, difference: bigint, _id: string, fiyat: int>>"


def nearest_in_group(points: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each (m2, binaYasi) of a group, the k + 1 nearest listings, those at the point itself included.

    `points` has up to k + 1 listings per point, in the columns m2, binaYasi, scraped_at, _id and
    fiyat, and for several groups each one's number in `group`. Listings of a group and age are a line, in order of
    area. The nearest ones on a line are next to a point's area. All points look at their own line first, then at
    the next older and younger ones, until a line is further away than the last listing that they have.
    """
    keys = [("scraped_at", "descending"), ("_id", "ascending")]
    points = points.iloc[pc.sort_indices(pa.Table.from_pandas(points[[c for c, _ in keys]], preserve_index=False), sort_keys=keys).to_numpy()]
    n, far, low, bits = len(points), np.iinfo(np.int64).max, 2**31, 33  # an earlier row wins a tie
    m2, age = points["m2"].to_numpy(np.int64), points["binaYasi"].to_numpy(np.int64)
    group = points["group"].to_numpy(np.int64) if "group" in points else np.zeros(n, np.int64)

    lines, line = np.unique((group << bits) + age + low, return_inverse=True)
    group_of, age_of = lines >> bits, (lines & ((1 << bits) - 1)) - low
    place = (line << bits) + m2 + low
    # Rows of equal places, from the first to the last and the other way round.
    up, down = np.argsort(place, kind="stable"), n - 1 - np.argsort(place[::-1], kind="stable")
    places = place[up]
    ends = np.searchsorted(places, np.arange(len(lines) + 1) << bits)
    targets = np.unique(places)
    own, at = targets >> bits, (targets & ((1 << bits) - 1)) - low
    best = np.full((len(targets), k + 1), far)  # difference * n + row

    def look(asking: np.ndarray, on: np.ndarray) -> None:
        """Compare each of these points with the listings next to its area on a line."""
        start = np.searchsorted(places, (on << bits) + at[asking] + low)[:, None]
        after, before = start + np.arange(k + 1), start - 1 - np.arange(k + 1)
        row = np.concatenate([up[np.minimum(after, n - 1)], down[np.maximum(before, 0)]], axis=1)
        inside = np.concatenate([after < ends[on + 1][:, None], before >= ends[on][:, None]], axis=1)
        found = (np.abs(m2[row] - at[asking, None]) + np.abs(age_of[on] - age_of[own[asking]])[:, None]) * n + row
        best[asking] = np.sort(np.concatenate([best[asking], np.where(inside, found, far)], axis=1), axis=1)[:, : k + 1]

    asking = {0: np.arange(len(targets))}
    away = 0
    while any(len(a) for a in asking.values()):
        for side, a in asking.items():
            for i in range(0, len(a), max(1, COMPARED_AT_ONCE)):
                part = a[i : i + max(1, COMPARED_AT_ONCE)]
                look(part, own[part] + side * away)
        away += 1
        asking = {side: asking.get(side, np.arange(len(targets))) for side in (1, -1)}
        for side, a in asking.items():
            a = a[(own[a] + side * away >= 0) & (own[a] + side * away < len(lines))]
            on = own[a] + side * away
            asking[side] = a[(group_of[on] == group_of[own[a]]) & (np.abs(age_of[on] - age_of[own[a]]) <= best[a, k] // n)]

    target, i = np.nonzero(best != far)
    difference, row = np.divmod(best[target, i], n)
    listings = [pa.array(i, pa.int32()), pa.array(difference), pa.array(points["_id"].to_numpy()[row], pa.string()), pa.array(points["fiyat"].to_numpy()[row], pa.int32())]
    starts = pa.array(np.searchsorted(target, np.arange(len(targets) + 1)), pa.int32())
    nearest = pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(listings, names=["place", "difference", "_id", "fiyat"]))
    return pd.DataFrame({"group": group_of[own], "m2": at, "binaYasi": age_of[own], "nearest": pd.Series(nearest, dtype=pd.ArrowDtype(nearest.type))})


def comparable_listings(captures: DataFrame, k: int = COMPARABLES, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """For each listing the k most similar ones of its district and layout: (_id, rank, comparable_id, difference, fiyat).

    The difference of two listings is that of their areas plus that of their buildings' ages.
    Ties go to the listing seen last, then to the lower id. `captures` holds each listing's latest capture.

    Of the listings with the same area and age, k + 1 can be anyone's nearest. Only these are
    compared, so a district's task holds its areas and ages, not its listings. A task
    compares many districts at once, as most are small.
    """
    point = [*ALIKE, "m2", "binaYasi"]
    listings = valid_listings(captures, config, keep=("_id", "binaYasi", "scraped_at"))
    order = F.struct((-F.unix_micros("scraped_at")).alias("last"), "_id", "fiyat")
    # Grouped twice: a common point is first cut down in parts.
    part = F.pmod(F.xxhash64("_id"), F.lit(64)).alias("part")
    first = lambda rows: F.slice(F.sort_array(rows), 1, k + 1).alias("rows")
    points = (
        listings.groupBy(*point, part).agg(first(F.collect_list(order)))
        .groupBy(*point).agg(first(F.flatten(F.collect_list("rows"))))
        .select(*point, F.inline("rows"))
        .withColumn("scraped_at", -F.col("last"))
    )

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, number in _whole_groups(batches, ALIKE, LISTINGS_AT_ONCE):
            found = nearest_in_group(rows.drop_columns(ALIKE).to_pandas().assign(group=number), k)
            names = rows.select(ALIKE).take(np.searchsorted(number, found["group"]))
            values = [pa.array(found[c], pa.int32()) for c in ("m2", "binaYasi")] + [pa.array(found["nearest"])]
            yield from pa.table([*names.columns, *values], names=[*ALIKE, "m2", "binaYasi", "nearest"]).to_batches(10_000)

    found = points.repartition(*ALIKE).sortWithinPartitions(*ALIKE).mapInArrow(nearest, _POINT)
    others = F.slice(F.filter("nearest", lambda x: x["_id"] != F.col("_id")), 1, k)
    return (
        listings.select("_id", *point).join(found, point)
        .select("_id", F.posexplode(others).alias("place", "other"))
        .select("_id", (F.col("place") + 1).alias("rank"), F.col("other._id").alias("comparable_id"), "other.difference", "other.fiyat")
    )


def market_prices(raw: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """Listings and median price per square metre by district and month of capture: (il, ilce, month, listings, median_price_m2).

    A listing counts by its latest capture in the month, so that later captures change nothing in earlier months.
    """
    month = month_of("scraped_at").alias("seen_in")
    rows = valid_listings(latest_captures(raw.withColumn("seen_in", month), per=("seen_in",)), config, keep=("seen_in",))
    return rows.groupBy("il", "ilce", F.col("seen_in").alias("month")).agg(
        F.count("*").alias("listings"), F.median(F.col("fiyat") / F.col("m2")).alias("median_price_m2")
    )


def prices_when_requested(requests: DataFrame, market: DataFrame) -> DataFrame:
    """Requests (request_id, requested_at, m2, il, ilce) with their district's market in the last month before that has one.

    `market` is a written table: it has a row per district and month, and Spark
    broadcasts it where it is small. A request without such a month keeps its row.
    """
    months = Window.partitionBy("il", "ilce").orderBy("month")
    known = market.withColumn("until", F.lead("month").over(months))
    asked = requests.withColumn("asked_in", month_of("requested_at")).alias("r")
    holds = (F.col("asked_in") > F.col("k.month")) & (F.col("k.until").isNull() | (F.col("asked_in") <= F.col("k.until")))
    same = (F.col("r.il") == F.col("k.il")) & (F.col("r.ilce") == F.col("k.ilce"))
    price = F.when(F.col("m2") > 0, F.col("median_price_m2") * F.col("m2")).alias("market_price")
    return asked.join(known.alias("k"), same & holds, "left").select(
        "request_id", "requested_at", "m2", "r.il", "r.ilce", "month", "listings", "median_price_m2", price
    )


def time_on_market(captures: DataFrame, gone_days: int = GONE_DAYS, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """How long listings stay online by district and layout: (il, ilce, oda, days, at_risk, gone, online_share).

    A listing is online from its posting to its last capture. One seen in the last `gone_days`
    before the newest capture may still be online: it counts as long as it was watched, and
    never as gone. `online_share` estimates which share is online for more than `days` whole
    days, by the product-limit rule: at each age, the share of `at_risk` listings, watched
    for so long at least, that were not `gone` at that age.

    `captures` holds each listing's latest capture. There is one row for each age that occurs.
    """
    newest, seen = captures.agg(F.max(F.unix_micros("scraped_at"))).scalar(), F.unix_micros("scraped_at")
    rows = valid_listings(captures, config, keep=("ilan_tarihi", "scraped_at")).select(
        "il", "ilce", "oda",
        F.greatest(F.floor((seen - F.unix_micros("ilan_tarihi")) / DAY), F.lit(0)).cast("int").alias("days"),
        (newest - seen > gone_days * DAY).cast("long").alias("gone"),
    )
    group = ["il", "ilce", "oda"]
    ages = rows.groupBy(*group, "days").agg(F.count("*").alias("n"), F.sum("gone").alias("gone"))
    at_risk = F.sum("n").over(Window.partitionBy(*group).orderBy(F.desc("days")))
    stayed = F.product(1 - F.col("gone") / F.col("at_risk")).over(Window.partitionBy(*group).orderBy("days"))
    return ages.withColumn("at_risk", at_risk).select(*group, "days", "at_risk", "gone", stayed.alias("online_share"))


_CELL_SUMS = ("n", "size", "age", "price", "size_size", "size_age", "age_age", "size_price", "age_price")


def _district_sums(months: list, layouts: list):
    """Each partition's part of the normal equations, districts taken out by their means."""
    width = len(months) + len(layouts) + 2
    month_of_, layout_of = ({v: i for i, v in enumerate(x)} for x in (months, layouts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = pd.concat([b for b in batches if len(b)] or [pd.DataFrame(columns=["il", "ilce", "month", "oda", *_CELL_SUMS])], ignore_index=True)
        gram, target = np.zeros((width, width)), np.zeros(width)
        for _, rows in cells.groupby(["il", "ilce"], sort=True):
            n, size, age, price, *squares = (rows[c].to_numpy(float) for c in _CELL_SUMS)
            at = rows["month"].map(month_of_).to_numpy(), len(months) + rows["oda"].map(layout_of).to_numpy()
            total = np.zeros(width)
            for i in at:
                np.add.at(total, i, n)
                np.add.at(gram, (i, i), n)
                np.add.at(target, i, price)
                for column, values in ((-2, size), (-1, age)):
                    np.add.at(gram, (i, column), values)
                    np.add.at(gram, (column, i), values)
            np.add.at(gram, at, n)
            np.add.at(gram, at[::-1], n)
            total[-2:] = size.sum(), age.sum()
            size_size, size_age, age_age, size_price, age_price = (x.sum() for x in squares)
            gram[-2:, -2:] += [[size_size, size_age], [size_age, age_age]]
            target[-2:] += size_price, age_price
            gram -= np.outer(total, total) / n.sum()
            target -= total * price.sum() / n.sum()
        yield pd.DataFrame({"gram": [gram.ravel().tolist()], "target": [target.tolist()]})

    return run


def house_price_index(captures: DataFrame, config: CleaningConfig = DEFAULT_CLEANING) -> DataFrame:
    """How prices move from month to month with district, layout, area and age held equal: (month, listings, price_index).

    The logarithm of a price is explained by least squares as the sum of an effect of its
    district, of its layout and of its month of posting, and multiples of the logarithm of the area
    and of the building's age. The first month's index is 100. It is missing for a month
    that the data don't tie to the first one.

    `captures` holds each listing's latest capture. Listings are summed up by district, month and
    layout; districts are taken out by their means where their sums are. What reaches the driver
    has the size of the months and layouts squared, for each partition.
    """
    spark = captures.sparkSession
    size, age, price = F.log("m2"), F.col("binaYasi").cast("double"), F.log("fiyat")
    rows = valid_listings(captures, config, keep=("binaYasi", "ilan_tarihi")).withColumns({"month": month_of("ilan_tarihi"), "size": size, "age": age, "price": price})
    products = {f"{a}_{b}": F.sum(F.col(a) * F.col(b)) for a, b in (("size", "size"), ("size", "age"), ("age", "age"), ("size", "price"), ("age", "price"))}
    sums = {"n": F.count("*"), **{c: F.sum(c) for c in ("size", "age", "price")}, **products}
    cells = rows.groupBy("il", "ilce", "month", "oda").agg(*(sums[c].alias(c) for c in _CELL_SUMS)).repartition("il", "ilce").persist()
    try:
        months = cells.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
        layouts = sorted(r.oda for r in cells.select("oda").distinct().collect())
        parts = cells.mapInPandas(_district_sums([r.month for r in months], layouts), "gram array<double>, target array<double>").collect()
    finally:
        cells.unpersist()
    width = len(months) + len(layouts) + 2
    gram = np.sum([p.gram for p in parts], axis=0).reshape(width, width) if months else np.zeros((width, width))
    index = _month_effects(gram, np.sum([p.target for p in parts], axis=0), len(months)) if months else []
    found = [(r.month, r.n, None if e is None else 100 * math.exp(e)) for r, e in zip(months, index, strict=True)]
    return spark.createDataFrame(found, "month date, listings long, price_index double")


def _month_effects(gram: np.ndarray, target: np.ndarray, months: int) -> list[float | None]:
    """Each month's effect less the first one's; None where the equations leave it open."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    values, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    known = values > 1e-9 * max(values.max(), 1e-300)
    basis = vectors[:, known]
    effects = basis @ ((basis.T @ (target / scale)) / values[known])
    out: list[float | None] = []
    for month in range(months):
        contrast = np.zeros(len(gram))
        contrast[month] += 1 / scale[month]
        contrast[0] -= 1 / scale[0]
        size = np.linalg.norm(contrast)
        is_open = size > 0 and np.linalg.norm(contrast - basis @ (basis.T @ contrast)) > 1e-6 * size
        out.append(None if is_open else float(contrast @ effects))
    return out
