from __future__ import annotations

from shelfcast.operators.access import resolve_permissions
from shelfcast.plans.access import get_reader_table, secure_app_view
from shelfcast.sources.schemas import GRANTS, SALES, SKUS, STORES
from tests.building import to_multiset, make_df, values, write_source


def test_permissions_are_inherited_one_way_through_deep_and_cyclic_roles(spark):
    role_chain = [(f"level{level + 1}", "ROLE", f"level{level}") for level in range(12)]
    grants = [
        *role_chain,
        ("level0", "REGION", "North"),
        ("level10", "ROLE", "level12"),
        ("level11", "ROLE", "planner"),
    ]
    assert values(resolve_permissions(make_df(spark, GRANTS, grants))) == to_multiset(
        *((f"level{level}", "North") for level in range(13)),
        *((grantee, None) for grantee in ("planner", "level10", "level11", "level12")),
    )


def test_reader_table_excludes_restricted_data_and_is_emptied_on_revocation(
    spark, tmp_path, warehouse
):
    tables = {
        STORES: [
            ("S1", None, "North", None, None),
            ("S2", None, "South", None, None),
            ("S3", None, None, None, None),
        ],
        SKUS: [("K1", None, None, None, "1.005", 2)],
        SALES: [("2024-03-01", store, "K1", 1, 2) for store in ("S1", "S2", "S3")],
        GRANTS: [
            ("clerk", "REGION", "North"),
            ("buyer", "REGION", "South"),
            ("buyer", "ROLE", "planner"),
        ],
    }
    readers = ["buyer", "clerk", "../Clerk"]

    def read_published_rows() -> list:
        return [
            values(get_reader_table(warehouse, reader).read(), "store_id", "cost")
            for reader in readers
        ]

    secure_app_view(
        spark, write_source(tmp_path / "granted", tables), warehouse.root.path, readers
    )
    assert read_published_rows() == [
        to_multiset(("S2", 1.01)),
        to_multiset(("S1", None)),
        to_multiset(),
    ]
    secure_app_view(
        spark,
        write_source(tmp_path / "revoked", {**tables, GRANTS: []}),
        warehouse.root.path,
        ["buyer"],
    )
    assert read_published_rows() == [
        to_multiset(),
        to_multiset(("S1", None)),
        to_multiset(),
    ]
    assert (
        spark.read.parquet(
            get_reader_table(warehouse, "buyer").location.path, recursiveFileLookup=True
        ).count()
        == 0
    )
