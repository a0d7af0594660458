"""Connected components of long chains and of stars."""

from ledger_audit.operators.graph import connected_components


def test_long_chain_and_star_are_whole(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)] + [(2000, 2000)]
    ids = {i for edge in chain + star for i in edge} | {5000}
    found = connected_components(spark.createDataFrame([(i,) for i in ids], "id long"),
                                 spark.createDataFrame([(b, a) for a, b in chain + star], "src long, dst long"))
    expected = {i: 0 if i <= 300 else 1000 if i < 2000 else i for i in ids}
    assert {r.id: r.component for r in found.collect()} == expected
