"""Films a renter is likely to rent next, learned from what all renters rent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.numbering import sequence_numbers
from tillstar.session import stored
from tillstar.sources.feeds import unique_rentals

PAIR = ["customer_id", "film_id"]
#: Films kept next to each film: those its renters prefer most.
NEIGHBOURS = 50
#: Renters' worth of doubt about what a film's renters prefer. More doubt, more popular films;
#: with far more than these every list would be the same.
PRIORS = (10.0, 100.0, 1_000.0)
#: Rentals that a task takes where each of them brings a list of films.
RENTALS_PER_TASK = 100_000
#: Films of one renter that are counted together.
BLOCK = 1_000


def _known_rentals(film: DataFrame, renter: DataFrame, rental: DataFrame) -> DataFrame:
    """One row per rental of a known film by a known renter, with how many ``earlier`` and ``later`` ones the renter has."""
    rentals = unique_rentals(rental.select("rental_id", *PAIR, "rental_date"))
    rentals = rentals.join(film.select("film_id"), "film_id", "left_semi").join(
        renter.select("customer_id"), "customer_id", "left_semi"
    )
    in_time = Window.partitionBy("customer_id").orderBy("rental_date", "rental_id", "film_id")
    earlier, n = F.row_number().over(in_time) - 1, F.count("*").over(Window.partitionBy("customer_id"))
    return rentals.select(*PAIR, earlier.alias("earlier"), n.alias("n")).select(*PAIR, "earlier", (F.col("n") - F.col("earlier") - 1).alias("later"))


def _hold_out(rentals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last rental of each renter who has an earlier one, and all others."""
    last = (F.col("later") == 0) & (F.col("earlier") > 0)
    return rentals.where(last).select(*PAIR), rentals.where(~last).withColumn("later", F.greatest(F.col("later") - 1, F.lit(0)))


def _popularity(film: DataFrame, seen: DataFrame) -> DataFrame:
    """``film_id, renters, place``: all films, the most-rented one in place 1."""
    counts = film.select("film_id").join(seen.groupBy("film_id").agg(F.count("*").alias("renters")), "film_id", "left")
    counts = counts.select("film_id", F.coalesce("renters", F.lit(0)).alias("renters"), (-F.coalesce("renters", F.lit(0))).alias("order"))
    return sequence_numbers(counts, ["order", "film_id"], name="place").select("film_id", "renters", "place")


Batches = Iterator[pa.RecordBatch]


def _whole(key: str, work: Callable[[pa.Table], Batches]) -> Callable[[Batches], Batches]:
    """Calls ``work`` with all rows of some keys at a time, where the rows of a key follow each other."""

    def run(batches: Batches) -> Batches:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last key of a batch may go on in the next one.
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1][key][-1].as_py() != keys[0]):
                yield from work(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from work(pa.Table.from_batches(held))

    return run


def _best_new(total: int, k: int, priors: Sequence[float]) -> Callable[[Batches], Batches]:
    """Scores the films of ``_recommend`` for whole renters, whose rows follow each other."""

    def scored(rows: pa.Table) -> Batches:
        renter = rows["customer_id"].to_numpy()
        first = np.flatnonzero(np.r_[True, renter[1:] != renter[:-1]])
        who = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rows)]))
        own, own_renters = rows["own"].to_numpy(), rows["own_renters"].to_numpy()
        films = np.bincount(who, own > 0)
        lists = rows["places"].combine_chunks()
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
        place, both, renters = (rows[name].combine_chunks().flatten().to_numpy() for name in ("places", "both", "renters"))
        share = renters / total
        beyond = np.where(own[row] > 0, both - own_renters[row] * share, 0.0)
        # One number for a renter and a film.
        step = int(max(place.max(initial=0), own.max())) + 1
        found, at, same = np.unique(who[row] * step + place, return_index=True, return_inverse=True)
        new = ~np.isin(found, who * step + own)
        who, place, share = found[new] // step, found[new] % step, share[at][new]
        for prior in priors:
            taste = np.bincount(same, beyond / (own_renters[row] + prior), len(found))[new]
            score = share + taste / films[who]
            order = np.lexsort((place, -score, who))
            rank = np.arange(len(order)) - np.searchsorted(who, who[order]) + 1
            best, rank = order[rank <= k], rank[rank <= k]
            columns = [renter[first][who[best]], np.full(len(best), prior), rank.astype(np.int32), place[best], score[best]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["customer_id", "prior", "rank", "place", "score"])

    return _whole("customer_id", scored)


class _Renters:
    """How many renters the film in each place has.

    Places go by renters, so the last place of each number tells all. Of ``n``
    rentals, films can have at most ``sqrt(2 n)`` different numbers of renters.
    """

    def __init__(self, popular: DataFrame) -> None:
        steps = popular.groupBy("renters").agg(F.max("place").alias("last")).orderBy("last").collect()
        self.numbers, self.last = (np.array([r[name] for r in steps], np.int64) for name in ("renters", "last"))
        self.films = int(self.last.max(initial=0))
        self.rentals = int(self.numbers @ np.diff(self.last, prepend=0))

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.numbers[np.searchsorted(self.last, places)]

    def above(self, number: int) -> int:
        """The last place with more renters than ``number``, 0 if there is none."""
        return int(self.last[self.numbers > number].max(initial=0))

    def add(self, batches: Batches) -> Batches:
        """The rows with the renters of their own film and of each film in their lists."""
        for batch in batches:
            lists = batch["places"]
            ends = np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy()]).astype(np.int32)
            renters = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.at(lists.flatten().to_numpy())))
            own = pa.array(self.at(batch["own"].to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns, own, renters], [*batch.schema.names, "own_renters", "renters"])


def _nearest(total: int, renters: _Renters) -> Callable[[Batches], Batches]:
    """``own, places, both``: the ``NEIGHBOURS`` films that the renters of each own film prefer most.

    A row says that ``times`` renters of the own film have all films in ``places``.
    """

    def near(rows: pa.Table) -> Batches:
        lists = rows["places"].combine_chunks()
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
        own, place = rows["own"].to_numpy().astype(np.int64)[row], lists.flatten().to_numpy()
        # One number for two films.
        step = renters.films + 1
        pairs, same = np.unique(own * step + place, return_inverse=True)
        both = np.bincount(same, rows["times"].to_numpy()[row]).astype(np.int64)
        own, place = pairs // step, pairs % step
        beyond = both - renters.at(own) * (renters.at(place) / total)
        order = np.lexsort((place, -beyond, own))
        order = order[((beyond > 0) & (own != place))[order]]
        order = order[np.arange(len(order)) - np.searchsorted(own[order], own[order]) < NEIGHBOURS]
        films, first = np.unique(own[order], return_index=True)
        ends = pa.array(np.r_[first, len(order)].astype(np.int32))
        columns = [pa.ListArray.from_arrays(ends, pa.array(x[order].astype(np.int32))) for x in (place, both)]
        yield pa.RecordBatch.from_arrays([pa.array(films.astype(np.int32)), *columns], ["own", "places", "both"])

    return _whole("own", near)


def _neighbours(films: DataFrame, total: int, renters: _Renters, tasks: int) -> DataFrame:
    """The lists of ``_nearest``, from the ``places`` of each renter's films.

    A film gets the lists of its renters and counts the films in them, so pairs
    of films never move one by one. Long lists are cut into blocks, which meet in
    many tasks, and films with more renters than a task takes are counted
    before their rows come together.
    """
    cut = F.transform(F.sequence(F.lit(1), F.size("places"), F.lit(BLOCK)), lambda at: F.slice("places", at, BLOCK))
    blocks = films.select("customer_id", cut.alias("blocks"))
    blocks = blocks.select("customer_id", "blocks", F.posexplode("blocks").alias("i", "mine"))
    blocks = blocks.select("customer_id", "i", "mine", F.posexplode("blocks").alias("j", "places"))
    meet = blocks.repartition(tasks, "customer_id", "i", "j").select(F.explode("mine").alias("own"), "places")
    often = renters.above(RENTALS_PER_TASK)
    rows = meet.where(F.col("own") > often).withColumn("times", F.lit(1).cast("long"))
    if often:
        counted = meet.where(F.col("own") <= often).select("own", F.explode("places").alias("place"))
        counted = counted.groupBy("own", "place").agg(F.count("*").alias("times"))
        rows = rows.unionAll(counted.select("own", F.array("place"), "times"))
    rows = rows.repartition(tasks, "own").sortWithinPartitions("own")
    return rows.mapInArrow(_nearest(total, renters), "own int, places array<int>, both array<int>")


def _recommend(film: DataFrame, rentals: DataFrame, k: int, priors: Sequence[float]) -> DataFrame:
    """``customer_id, prior, rank, film_id, score``: the ``k`` best new films of each renter.

    The score is the chance that a renter has the film, as far as the renter's
    own films tell: the mean over these of ``(both + prior * share) / (renters
    + prior)``, where ``both`` renters have both films and ``share`` of all have
    the new one. That is the share itself plus what the film's renters prefer
    beyond it, which is kept for ``NEIGHBOURS`` films each. So only films next
    to the renter's own can beat the most popular ones, and no others are scored.

    Each own film brings its neighbours to the renter as one list, and films go by
    their places, so that little moves. The number of tasks grows with the
    rentals, so that the lists of a task fit in its memory.
    """
    seen = stored(rentals.select(*PAIR).distinct(), "seen-films")
    popular = stored(_popularity(film, seen).withColumn("place", F.col("place").cast("int")), "film-places")
    renters = _Renters(popular)
    popular = popular.select("film_id", "place")
    films = seen.join(popular, "film_id").groupBy("customer_id").agg(F.collect_list("place").alias("places"))
    films = stored(films, "renter-films")
    total = films.count()
    tasks = renters.rentals // RENTALS_PER_TASK + 1

    near = stored(_neighbours(films, total, renters, tasks), "near-films").repartition(tasks, "own")
    own = films.select("customer_id", F.explode("places").alias("own")).repartition(tasks, "own")
    rows = own.join(near, "own", "left").select("customer_id", "own", *(F.coalesce(c, F.array()).alias(c) for c in ("places", "both")))
    # Among so many most popular films k are new to the renter, if that many are left.
    most = F.least(F.size("places") + k, F.lit(renters.films))
    most_rented = films.select("customer_id", F.lit(0), F.sequence(F.lit(1), most), F.array_repeat(F.lit(0), most))
    rows = rows.unionAll(most_rented).repartition(tasks, "customer_id").sortWithinPartitions("customer_id")
    score = _best_new(total, k, priors)
    best = rows.mapInArrow(
        lambda batches: score(renters.add(batches)), "customer_id long, prior double, rank int, place long, score double"
    )
    return best.join(popular, "place").select("customer_id", "prior", "rank", "film_id", "score")


def _best_prior(film: DataFrame, rentals: DataFrame, k: int) -> float:
    """The prior whose lists hold most of the renters' latest films, learned without these."""
    last, others = _hold_out(rentals)
    lists = _recommend(film, others, k, PRIORS)
    hits = lists.join(last, PAIR, "left_semi").groupBy("prior").agg(F.count("*").alias("hits"))
    best = hits.orderBy(F.desc("hits"), "prior").first()
    return best["prior"] if best else PRIORS[1]


def film_recommendations(film: DataFrame, renter: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films that each renter is most likely to rent and never has, best first.

    How far a renter's own films count against popularity is chosen by the
    latest rentals, which are held out for it. Renters without a rental get no list.
    """
    rentals = stored(_known_rentals(film, renter, rental), "known-rentals")
    found = _recommend(film, rentals, k, [_best_prior(film, rentals, k)])
    return found.join(film.select("film_id", "title"), "film_id").select("customer_id", "rank", "film_id", "title", "score")


def recommendation_hit_rates(film: DataFrame, renter: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    """How often a renter's latest film is in a list made without that rental.

    One row: ``renters`` with an earlier rental, ``hit_rate`` of the model and
    ``popular_hit_rate`` of the ``k`` most-rented films that the renter had
    not rented before.
    """
    rentals = stored(_known_rentals(film, renter, rental), "known-rentals")
    last, earlier = _hold_out(rentals)
    lists = _recommend(film, earlier, k, [_best_prior(film, earlier, k)])
    hits = lists.join(last, PAIR, "left_semi").select("customer_id", F.lit(1).alias("hit"))

    counts = earlier.groupBy("film_id").agg((-F.count("*")).alias("order"))
    place = sequence_numbers(counts, ["order", "film_id"], name="place").select("film_id", "place")
    wanted = last.join(place, "film_id").select("customer_id", F.col("film_id").alias("latest"), F.col("place").alias("latest_place"))
    # The latest film moves up one place for each better-placed film rented before.
    popular = (
        wanted.join(earlier.select(*PAIR).distinct().join(place, "film_id"), "customer_id")
        .groupBy("customer_id", "latest_place")
        .agg(F.count_if(F.col("place") < F.col("latest_place")).alias("better"), F.bool_or(F.col("film_id") == F.col("latest")).alias("again"))
        .where((F.col("latest_place") - F.col("better") <= k) & ~F.col("again"))
        .select("customer_id", F.lit(1).alias("popular_hit"))
    )
    return (
        last.join(hits, "customer_id", "left")
        .join(popular, "customer_id", "left")
        .agg(
            F.count("*").alias("renters"),
            F.avg(F.coalesce("hit", F.lit(0))).alias("hit_rate"),
            F.avg(F.coalesce("popular_hit", F.lit(0))).alias("popular_hit_rate"),
        )
    )
