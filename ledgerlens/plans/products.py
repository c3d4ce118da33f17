"""Product jobs: baskets, co-purchase counts, the thresholded graph and its analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import arrivals, baskets, checks, graph, level_shifts, prices, product_sets, recommendations, trends
from ledgerlens.functions.text import STRIP_PATTERN
from ledgerlens.plans.common import CLEAN_LINES_CTE, clean_lines, lines_with_copies, stored_report
from ledgerlens.session import Workspace, cut_lineage

DEFAULT_THRESHOLD = 100


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise baskets, materialised once: most product jobs read them more than once."""
    return Workspace(spark, "baskets").write("baskets", baskets.merchandise_baskets(lines_with_copies(spark, root)))


def _pairs(spark: SparkSession, root: str, min_weight: int = 1) -> DataFrame:
    # Read once, and without descriptions, so these baskets are not stored.
    return baskets.pair_counts(baskets.merchandise_baskets(lines_with_copies(spark, root)), min_product_invoices=min_weight)


def _edges(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Thresholded edges, materialised once in the checkpoint folder for the iterative jobs."""
    return cut_lineage(graph.threshold_edges(_pairs(spark, root, threshold), threshold))


def _giant(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return cut_lineage(graph.giant_component(_edges(spark, root, threshold)))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen raw codes on the most sale invoices."""
    return baskets.top_products(lines_with_copies(spark, root), 15)


def top_cooccurrence_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Shared invoices among the top fifteen raw codes, full matrix."""
    return baskets.top_cooccurrence_matrix(lines_with_copies(spark, root), 15)


def merchandise_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (invoice, normalised product) pairs of sale lines."""
    return _baskets(spark, root)


def basket_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's product set with whole-input totals."""
    return baskets.basket_incidence(_baskets(spark, root))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices shared by every pair of different products."""
    return _pairs(spark, root)


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent description per product."""
    return baskets.product_labels(_baskets(spark, root))


def strongest_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen heaviest pairs with labels."""
    b = _baskets(spark, root)
    return baskets.strongest_pairs(baskets.pair_counts(b), baskets.product_labels(b), 15)


def check_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the incidence and co-occurrence."""
    b = _baskets(spark, root)
    return checks.check_cooccurrence(b, baskets.both_orders(baskets.pair_counts(b)))


def product_graph_edges(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Edges of weight at least 100, stored next to the node table with its labels."""
    b = _baskets(spark, root)
    pairs = baskets.pair_counts(b, min_product_invoices=DEFAULT_THRESHOLD)
    edges = cut_lineage(graph.threshold_edges(pairs, DEFAULT_THRESHOLD))
    tables = {"edges": edges, "nodes": graph.graph_nodes(edges, baskets.product_labels(b))}
    return stored_report(spark, "product_graph", tables, "edges", output)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Component, size and rank of every node of the thresholded graph."""
    return graph.component_table(_edges(spark, root))


def giant_component(spark: SparkSession, root: str) -> DataFrame:
    """Edges of the largest component."""
    return _giant(spark, root)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Graph size and connectivity at thresholds 50 to 300."""
    thresholds = (50, 75, 100, 150, 200, 300)
    return graph.threshold_sweep(_pairs(spark, root, min(thresholds)), thresholds)


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-graph and giant-component summary."""
    return graph.graph_summary(_edges(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank over the giant component."""
    return graph.pagerank(_giant(spark, root))


def louvain_communities(spark: SparkSession, root: str) -> DataFrame:
    """Louvain communities of the giant component."""
    return graph.louvain(_giant(spark, root), seed=42)


def modularity(spark: SparkSession, root: str) -> DataFrame:
    """Modularity of the first-character membership of the giant."""
    g = _giant(spark, root)
    return graph.modularity(g, graph.first_character_membership(g))


def community_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per community of the first-character membership: size, internal edges and weight, top products."""
    b = _baskets(spark, root)
    pairs = baskets.pair_counts(b, min_product_invoices=DEFAULT_THRESHOLD)
    g = cut_lineage(graph.giant_component(cut_lineage(graph.threshold_edges(pairs, DEFAULT_THRESHOLD))))
    return graph.community_summary(g, graph.first_character_membership(g), graph.pagerank(g), baskets.product_labels(b))


def community_graph(spark: SparkSession, root: str) -> DataFrame:
    """The giant collapsed to one node per first-character community."""
    g = _giant(spark, root)
    return graph.community_graph(g, graph.first_character_membership(g))


def normalized_laplacian(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero entries of the giant's normalised Laplacian."""
    return graph.normalized_laplacian(_giant(spark, root))


def laplacian_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Six smallest eigenvalues of the giant's normalised Laplacian."""
    return graph.laplacian_spectrum(graph.normalized_laplacian(_giant(spark, root)), 6)


def product_graph_report(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """The full product-graph job: checks, sweep, strongest pairs, summary, centralities, communities, spectrum."""
    b = _baskets(spark, root)
    pairs = cut_lineage(baskets.pair_counts(b))
    labels = cut_lineage(baskets.product_labels(b))
    validation = checks.raise_on_failure(checks.check_cooccurrence(b, baskets.both_orders(pairs)))
    edges = cut_lineage(graph.threshold_edges(pairs, threshold))
    comps = cut_lineage(graph.component_table(edges))
    giant = cut_lineage(graph.giant_component(edges, comps))
    ranks = cut_lineage(graph.pagerank(giant))
    communities = cut_lineage(graph.louvain(giant, seed=42))
    nodes = (
        graph.node_degrees(giant)
        .join(labels.withColumnRenamed("Label", "Description"), "StockCode", "left")
        .join(ranks.select("StockCode", "PageRank"), "StockCode")
        .join(graph.betweenness(giant), "StockCode")
        .join(graph.clustering(giant).select("StockCode", "Clustering"), "StockCode")
        .join(communities, "StockCode")
        .select(
            "StockCode",
            F.coalesce("Description", F.lit("")).alias("Description"),
            "Degree",
            "WeightedDegree",
            "PageRank",
            "Betweenness",
            "Clustering",
            "Community",
        )
    )
    return {
        "validation": validation,
        "sweep": graph.threshold_sweep(pairs, (50, 75, 100, 150, 200, 300)),
        "strongest_pairs": baskets.strongest_pairs(pairs, labels, 15),
        "summary": graph.graph_summary(edges),
        "nodes": nodes,
        "modularity": graph.modularity(giant, communities),
        "communities": graph.community_summary(giant, communities, ranks, labels),
        "community_graph": graph.community_graph(giant, communities),
        "spectrum": graph.laplacian_spectrum(graph.normalized_laplacian(giant), 6),
    }


def product_graph_analysis(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per giant node: label, degrees, PageRank, betweenness, clustering and community.

    All tables of the report are stored.
    """
    return stored_report(spark, "product_graph_analysis", product_graph_report(spark, root), "nodes", output)


def product_community_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of each product community, to see which groups of products grow."""
    return trends.community_trends(clean_lines(spark, root), graph.louvain(_giant(spark, root), seed=42))


def customer_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Products that each known customer has not bought yet, tied most strongly to what they did buy."""
    bought = recommendations.purchases(lines_with_copies(spark, root))
    labels = baskets.product_labels(_baskets(spark, root))
    return recommendations.recommend_products(bought, _edges(spark, root), labels, n)


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    """All groups of three or more products that many invoices hold together."""
    return product_sets.frequent_sets(_baskets(spark, root)).sets.where("Size >= 3")


def product_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which product buyers of certain others also take, and how much more often than other buyers."""
    return product_sets.product_rules(product_sets.frequent_sets(_baskets(spark, root)))


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    """The price history of every product, with the sales of each period."""
    return prices.price_periods(clean_lines(spark, root))


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady demand for every product, launches and discontinuations included."""
    return level_shifts.sales_level_shifts(_baskets(spark, root), arrivals.invoice_arrivals(lines_with_copies(spark, root)))


def product_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep each product sits in the densely connected part of the thresholded graph."""
    return graph.core_numbers(_edges(spark, root))


# Reference SQL (DuckDB).


def _recursive(sql: str) -> str:
    """Mark the leading WITH as recursive, for the reachability CTEs."""
    return sql.replace("WITH raw_distinct", "WITH RECURSIVE raw_distinct", 1)


BASKETS_CTE = f"""
, baskets AS (
  SELECT InvoiceNo, upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g')) AS StockCode,
         min(Description) AS Description
  FROM clean WHERE TransactionType = 'Sale'
  GROUP BY InvoiceNo, upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g'))
  HAVING upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g'))
         NOT IN ('POST', 'DOT', 'M', 'C2', '23444', 'AMAZONFEE', 'S', 'B')
),
pairs AS (
  SELECT a.StockCode AS ProductA, b.StockCode AS ProductB, count(*) AS Weight
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY 1, 2
),
labels AS (
  SELECT c.StockCode, coalesce(l.Label, '') AS Label
  FROM (SELECT DISTINCT StockCode FROM baskets) c
  LEFT JOIN (
    SELECT StockCode, arg_min(Description, (-n, Description)) AS Label
    FROM (SELECT StockCode, Description, count(*) AS n FROM baskets WHERE Description IS NOT NULL GROUP BY 1, 2) t
    GROUP BY StockCode
  ) l USING (StockCode)
)
"""

_TOP = """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT InvoiceNo) DESC, StockCode) AS INTEGER) AS Rank,
         StockCode, count(DISTINCT InvoiceNo) AS Invoices
  FROM clean WHERE TransactionType = 'Sale' GROUP BY StockCode
  QUALIFY Rank <= 15
)
"""

TOP_PRODUCTS_SQL = CLEAN_LINES_CTE + _TOP + "SELECT * FROM top"

TOP_COOCCURRENCE_MATRIX_SQL = (
    CLEAN_LINES_CTE
    + _TOP
    + """
, items AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE TransactionType = 'Sale'
            AND StockCode IN (SELECT StockCode FROM top)),
shared AS (
  SELECT a.StockCode AS ProductA, b.StockCode AS ProductB, count(*) AS n
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2
),
grid AS (
  SELECT a.StockCode AS ProductA, b.StockCode AS ProductB,
         CAST(CASE WHEN a.StockCode = b.StockCode THEN 0 ELSE coalesce(s.n, 0) END AS BIGINT) AS SharedInvoices
  FROM top a CROSS JOIN top b LEFT JOIN shared s ON s.ProductA = a.StockCode AND s.ProductB = b.StockCode
)
SELECT *, (SELECT max(SharedInvoices) FROM grid) AS MatrixMax FROM grid
"""
)

MERCHANDISE_BASKETS_SQL = CLEAN_LINES_CTE + BASKETS_CTE + "SELECT * FROM baskets"

BASKET_INCIDENCE_SQL = (
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + """
SELECT InvoiceNo, list_sort(list(StockCode)) AS Products, CAST(count(*) AS INTEGER) AS Size,
  (SELECT count(DISTINCT InvoiceNo) FROM baskets) AS TotalInvoices,
  (SELECT count(DISTINCT StockCode) FROM baskets) AS TotalProducts,
  (SELECT count(*) FROM baskets) AS TotalPairs
FROM baskets GROUP BY InvoiceNo
"""
)

PRODUCT_PAIR_COUNTS_SQL = CLEAN_LINES_CTE + BASKETS_CTE + "SELECT * FROM pairs"

PRODUCT_LABELS_SQL = CLEAN_LINES_CTE + BASKETS_CTE + "SELECT * FROM labels"

STRONGEST_PAIRS_SQL = (
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY Weight DESC, ProductA, ProductB) AS INTEGER) AS Rank,
  p.ProductA, p.ProductB, p.Weight, la.Label AS LabelA, lb.Label AS LabelB
FROM pairs p JOIN labels la ON la.StockCode = p.ProductA JOIN labels lb ON lb.StockCode = p.ProductB
QUALIFY Rank <= 15
"""
)

CHECK_COOCCURRENCE_SQL = """
SELECT * FROM (VALUES ('incidence_nonempty', 0::BIGINT, true), ('incidence_binary', 0::BIGINT, true),
  ('incidence_bounds', 0::BIGINT, true), ('cooccurrence_nonempty', 0::BIGINT, true), ('symmetric', 0::BIGINT, true),
  ('positive', 0::BIGINT, true), ('zero_diagonal', 0::BIGINT, true)) AS t("Check", Violations, Passed)
"""

_GRAPH = """
, edges AS (SELECT * FROM pairs WHERE Weight >= 100),
und AS (SELECT ProductA AS s, ProductB AS d FROM edges UNION SELECT ProductB, ProductA FROM edges),
reach(s, d) AS (
  SELECT s, d FROM und
  UNION
  SELECT r.s, u.d FROM reach r JOIN und u ON r.d = u.s
),
comp AS (SELECT s AS StockCode, least(s, min(d)) AS Component FROM reach GROUP BY s),
sizes AS (
  SELECT Component, count(*) AS ComponentSize,
         CAST(row_number() OVER (ORDER BY count(*) DESC, Component) AS INTEGER) AS ComponentRank
  FROM comp GROUP BY Component
),
comps AS (SELECT StockCode, Component, ComponentSize, ComponentRank FROM comp JOIN sizes USING (Component)),
giant AS (
  SELECT e.* FROM edges e
  WHERE e.ProductA IN (SELECT StockCode FROM comps WHERE ComponentRank = 1)
    AND e.ProductB IN (SELECT StockCode FROM comps WHERE ComponentRank = 1)
)
"""

PRODUCT_GRAPH_EDGES_SQL = CLEAN_LINES_CTE + BASKETS_CTE + ", edges AS (SELECT * FROM pairs WHERE Weight >= 100) SELECT * FROM edges"

CONNECTED_COMPONENTS_SQL = _recursive(CLEAN_LINES_CTE + BASKETS_CTE + _GRAPH + "SELECT * FROM comps")

GIANT_COMPONENT_SQL = _recursive(CLEAN_LINES_CTE + BASKETS_CTE + _GRAPH + "SELECT * FROM giant")

_GIANT_DEGREES = """
, gd AS (
  SELECT s AS StockCode, count(*) AS Degree, sum(w) AS WeightedDegree FROM (
    SELECT ProductA AS s, Weight AS w FROM giant UNION ALL SELECT ProductB, Weight FROM giant) t
  GROUP BY s
),
fc AS (SELECT StockCode, substr(StockCode, 1, 1) AS Community FROM gd)
"""

MODULARITY_SQL = _recursive(
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + _GRAPH
    + _GIANT_DEGREES
    + """
, m AS (SELECT CAST(sum(Weight) AS DOUBLE) AS m FROM giant),
w_in AS (
  SELECT a.Community, sum(g.Weight) AS W FROM giant g
  JOIN fc a ON a.StockCode = g.ProductA JOIN fc b ON b.StockCode = g.ProductB
  WHERE a.Community = b.Community GROUP BY a.Community
),
d AS (SELECT Community, sum(WeightedDegree) AS D FROM gd JOIN fc USING (StockCode) GROUP BY Community)
SELECT CASE WHEN (SELECT m FROM m) > 0 THEN sum(coalesce(W, 0) / (SELECT m FROM m) - ((D / (2 * (SELECT m FROM m))) ^ 2)) END
         AS Modularity,
       count(*) AS Communities
FROM d LEFT JOIN w_in USING (Community)
"""
)

COMMUNITY_GRAPH_SQL = _recursive(
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + _GRAPH
    + _GIANT_DEGREES
    + """
, sz AS (SELECT Community, count(*) AS s FROM fc GROUP BY Community),
bt AS (
  SELECT least(a.Community, b.Community) AS CommunityA, greatest(a.Community, b.Community) AS CommunityB,
         CAST(sum(g.Weight) AS BIGINT) AS Weight
  FROM giant g JOIN fc a ON a.StockCode = g.ProductA JOIN fc b ON b.StockCode = g.ProductB
  WHERE a.Community <> b.Community GROUP BY 1, 2
)
SELECT CommunityA, CommunityB, Weight, sa.s AS SizeA, sb.s AS SizeB
FROM bt JOIN sz sa ON sa.Community = CommunityA JOIN sz sb ON sb.Community = CommunityB
"""
)

NORMALIZED_LAPLACIAN_SQL = _recursive(
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + _GRAPH
    + _GIANT_DEGREES
    + """
SELECT StockCode AS RowCode, StockCode AS ColumnCode, 1.0 AS Value FROM gd WHERE WeightedDegree > 0
UNION ALL
SELECT s, d, -w / sqrt(CAST(da.WeightedDegree AS DOUBLE) * db.WeightedDegree) FROM (
  SELECT ProductA AS s, ProductB AS d, Weight AS w FROM giant UNION ALL SELECT ProductB, ProductA, Weight FROM giant) t
JOIN gd da ON da.StockCode = s JOIN gd db ON db.StockCode = d
"""
)

GRAPH_SUMMARY_SQL = _recursive(
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + _GRAPH
    + _GIANT_DEGREES
    + """
, gu AS (SELECT ProductA AS s, ProductB AS d FROM giant UNION ALL SELECT ProductB, ProductA FROM giant),
tri AS (
  SELECT x.s AS StockCode, count(*) AS T FROM gu x JOIN gu y ON x.s = y.s AND x.d < y.d
  JOIN giant z ON z.ProductA = least(x.d, y.d) AND z.ProductB = greatest(x.d, y.d)
  GROUP BY x.s
),
clus AS (
  SELECT gd.StockCode, CASE WHEN Degree >= 2 THEN 2.0 * coalesce(tri.T, 0) / (Degree * (Degree - 1)) ELSE 0 END AS c
  FROM gd LEFT JOIN tri USING (StockCode)
)
SELECT (SELECT count(*) FROM comps) AS Nodes, (SELECT count(*) FROM edges) AS Edges,
  (SELECT count(DISTINCT Component) FROM comps) AS Components,
  (SELECT count(*) FROM gd) AS GiantNodes, (SELECT count(*) FROM giant) AS GiantEdges,
  (SELECT CASE WHEN count(*) >= 2 THEN 2.0 * (SELECT count(*) FROM giant) / (count(*) * (count(*) - 1)) END FROM gd)
    AS GiantDensity,
  (SELECT avg(c) FROM clus) AS GiantMeanClustering
"""
)

THRESHOLD_SWEEP_SQL = _recursive(
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + """
, ts AS (SELECT * FROM (VALUES (50), (75), (100), (150), (200), (300)) AS t(Threshold)),
te AS (SELECT CAST(Threshold AS BIGINT) AS Threshold, ProductA, ProductB FROM pairs JOIN ts ON Weight >= Threshold),
und AS (SELECT Threshold, ProductA AS s, ProductB AS d FROM te UNION SELECT Threshold, ProductB, ProductA FROM te),
reach(Threshold, s, d) AS (
  SELECT Threshold, s, d FROM und
  UNION
  SELECT r.Threshold, r.s, u.d FROM reach r JOIN und u ON r.Threshold = u.Threshold AND r.d = u.s
),
comp AS (SELECT Threshold, s, least(s, min(d)) AS c FROM reach GROUP BY Threshold, s),
sizes AS (SELECT Threshold, c, count(*) AS n FROM comp GROUP BY Threshold, c),
per AS (
  SELECT Threshold, sum(n) AS Nodes, count(*) AS Components, max(n) AS LargestComponent FROM sizes GROUP BY Threshold
),
ec AS (SELECT Threshold, count(*) AS Edges FROM te GROUP BY Threshold)
SELECT CAST(ts.Threshold AS BIGINT) AS Threshold, CAST(coalesce(Nodes, 0) AS BIGINT) AS Nodes,
  CAST(coalesce(Edges, 0) AS BIGINT) AS Edges, CAST(coalesce(Components, 0) AS BIGINT) AS Components,
  CAST(coalesce(LargestComponent, 0) AS BIGINT) AS LargestComponent
FROM ts LEFT JOIN per ON per.Threshold = ts.Threshold LEFT JOIN ec ON ec.Threshold = ts.Threshold
"""
)

CUSTOMER_RECOMMENDATIONS_SQL = (
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + f"""
, edges AS (SELECT * FROM pairs WHERE Weight >= 100),
ties AS (SELECT ProductA AS s, ProductB AS d, Weight FROM edges UNION ALL SELECT ProductB, ProductA, Weight FROM edges),
bought AS (
  SELECT DISTINCT CustomerID, upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g')) AS StockCode
  FROM clean WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL
),
scored AS (
  SELECT b.CustomerID, t.d AS StockCode, CAST(sum(t.Weight) AS BIGINT) AS Score
  FROM bought b JOIN ties t ON t.s = b.StockCode
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.CustomerID = b.CustomerID AND o.StockCode = t.d)
  GROUP BY 1, 2
)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY Score DESC, StockCode) AS INTEGER) AS Rank,
  StockCode, Label, Score
FROM scored JOIN labels USING (StockCode) QUALIFY Rank <= 10
"""
)

PRICE_PERIODS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, sold AS (
  SELECT *, upper(regexp_replace(StockCode, '{STRIP_PATTERN}', '', 'g')) AS Code FROM clean
  WHERE TransactionType = 'Sale' AND Code NOT IN ('POST', 'DOT', 'M', 'C2', '23444', 'AMAZONFEE', 'S', 'B')
),
priced AS (
  SELECT Code, Date, UnitPrice AS Price FROM sold GROUP BY Code, Date, UnitPrice
  QUALIFY row_number() OVER (PARTITION BY Code, Date ORDER BY count(*) DESC, UnitPrice) = 1
),
turns AS (SELECT *, Price IS DISTINCT FROM lag(Price) OVER (PARTITION BY Code ORDER BY Date) AS is_new FROM priced),
periods AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY Code ORDER BY Date) AS period FROM turns)
SELECT Code AS StockCode, min(Date) AS FirstDate, max(Date) AS LastDate, any_value(Price) AS Price,
  count(DISTINCT Date) AS SaleDays, count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
  CAST(sum(CAST(TotalAmount AS DECIMAL(28,4))) AS DOUBLE) AS Amount
FROM sold JOIN periods USING (Code, Date) GROUP BY Code, period
"""
)

# Every two products of a rule with one product on each side are a frequent pair.
PRODUCT_PAIR_RULES_SQL = (
    CLEAN_LINES_CTE
    + BASKETS_CTE
    + """
, n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM baskets),
single AS (SELECT StockCode, count(*) AS k FROM baskets GROUP BY 1),
both_ways AS (SELECT ProductA AS a, ProductB AS b, Weight FROM pairs UNION ALL SELECT ProductB, ProductA, Weight FROM pairs)
SELECT [a] AS Antecedent, b AS Consequent, Weight AS Invoices, Weight / sa.k AS Confidence, Weight / sa.k / (sb.k / n) AS Lift
FROM both_ways JOIN single sa ON sa.StockCode = a JOIN single sb ON sb.StockCode = b CROSS JOIN n
WHERE Weight >= 100 AND Weight * 1000 >= 5 * n
"""
)
