"""Test that sharding co-locates linked documents while keeping shards balanced."""

from collections import Counter, defaultdict
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from tests.support import final_plan, frame, rows
from tillhouse.llm.sharding import assign_shards, allocate_move_quotas


def check_balanced_shards(sharded_df, num_shards: int) -> dict[int, int]:
    """Assert that slots are contiguous and shard row counts differ by at most one; return each document's shard."""
    assignments = rows(sharded_df, "doc_id", "shard", "slot")
    assert Counter(row[1:] for row in assignments) == Counter(
        (n % num_shards, n // num_shards) for n in range(len(assignments))
    )
    return {doc_id: shard for doc_id, shard, _ in assignments}


def test_colocates_duplicate_texts_regardless_of_input_order(spark):
    docs = [(n, f"copy {n % 40}" if n < 150 else f"single {n}") for n in range(1003)]
    sharded_df = assign_shards(documents(spark, docs), 7)
    assert "Python" not in final_plan(sharded_df)
    shard_by_doc = check_balanced_shards(sharded_df, 7)
    assert all(shard_by_doc[n] == shard_by_doc[n % 40] for n in range(150))
    assert rows(assign_shards(documents(spark, docs[::-1]).coalesce(1), 7)) == rows(
        sharded_df
    )


def test_oversized_group_fills_one_shard_and_is_split(spark):
    shard_by_doc = check_balanced_shards(
        assign_shards(documents(spark, [(n, str(max(n, 299))) for n in range(900)]), 9),
        9,
    )
    assert max(Counter(shard_by_doc[n] for n in range(300)).values()) == 100


def test_balances_shard_bytes_with_mixed_text_lengths(spark):
    rng = Random(1)
    sharded_df = assign_shards(
        documents(
            spark, [(n, str(n) + "x" * rng.randrange(2000)) for n in range(2000)]
        ),
        10,
    )
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    assert max(sizes) < 1.03 * min(sizes)


def test_full_shards_swap_documents_to_reduce_cross_shard_links(spark):
    rng = Random(2)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(3)
    ]
    edge_case_links = [(None, 1), (1, 9999), (5, 5), *links[:20]]
    docs = documents(spark, [(n, "") for n in range(400)])
    links_df = frame(spark, "a int, b int", links + edge_case_links)

    def count_cross_shard_links(passes: int) -> int:
        shard_by_doc = check_balanced_shards(
            assign_shards(docs, 4, links_df, passes), 4
        )
        return sum(
            shard_by_doc[source] != shard_by_doc[target] for source, target in links
        )

    assert count_cross_shard_links(6) < 0.35 * count_cross_shard_links(0)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda shards: tuple(shards[:2])),
        st.integers(1, 20),
    ),
    st.lists(st.integers(0, 9), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(requests, spare_capacity):
    net_inflow = defaultdict(int)
    for (source, target), quota in allocate_move_quotas(
        requests, spare_capacity
    ).items():
        assert (
            min(requests[source, target], requests.get((target, source), 0))
            <= quota
            <= requests[source, target]
        )
        net_inflow[source] -= quota
        net_inflow[target] += quota
    assert all(
        net_inflow[shard] <= free_slots
        for shard, free_slots in enumerate(spare_capacity)
    )
