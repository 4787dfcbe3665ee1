"""Tests that surrogate keys are stable across subsequent, repeated and interrupted loads."""

from tests.support import frame, rows, stopping
from tillhouse import schemas
from tillhouse.layers.keyed_star import SurrogateKeyStar
from tillhouse.storage.files import HadoopFileSystem


def test_surrogate_keys_are_stable_and_inferred_members_are_updated(spark, lake):
    star = SurrogateKeyStar(lake)

    def load_star(users, buyer_ids):
        facts_df = frame(
            spark,
            schemas.FACT_ORDERS,
            [(f"o{n}", buyer_id) for n, buyer_id in enumerate(buyer_ids)],
        )
        star.load(
            frame(spark, schemas.DIM_USERS, users),
            frame(spark, schemas.DIM_PRODUCTS, []),
            facts_df,
        )
        return rows(
            star.users.table.read(), "user_key", "user_id", "name", "is_inferred"
        )

    unknown_member = (0, None, None, False)
    initial_members = [
        unknown_member,
        (1, "b", "Bea", False),
        (2, "c", None, True),
        (3, "d", None, True),
        (4, "e", "Eve", False),
    ]
    assert load_star([("b", "Bea"), ("e", "Eve")], ["c", "d", None]) == initial_members

    users = [("a", "Ann"), ("c", None), ("e", "Eva")]
    buyer_ids = ["c", "c ", None]
    with stopping(
        HadoopFileSystem,
        "move",
        when=lambda _, source, target: target == star.facts.path and "stage" in source,
    ):
        load_star(users, buyer_ids)
    assert rows(star.facts.read(), "user_key") == [(0,), (2,), (3,)]
    for _ in range(2):
        assert load_star(users, buyer_ids) == [
            *initial_members[:2],
            (2, "c", None, False),
            (3, "d", None, True),
            (4, "e", "Eva", False),
            (5, "a", "Ann", False),
            (6, "c ", None, True),
        ]
    assert rows(star.facts.read(), "order_id", "user_key", "product_key") == [
        ("o0", 2, 0),
        ("o1", 6, 0),
        ("o2", 0, 0),
    ]
