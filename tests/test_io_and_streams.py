"""Round trips through CSV, stream restarts, and the approximate aggregates."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_rows
from tradewind import schemas
from tradewind.plans import recommend
from tradewind.plans import sales as plans
from tradewind.plans.reference import reference_sql
from tradewind.sources.exports import read_recommendations, write_csv_export, write_recommendations
from tradewind.sources.tables import read_csv_table
from tradewind.sources.versions import current_version
from tradewind.streaming import lines as st


def test_invoice_lines_csv_round_trip(spark):
    # Made-up lines for the test: Thai names with commas, quotes, a line break and nulls.
    rows = [
        (1, "IV00000000001", "2022-02-01", "C00000001", 1000001, 2.0, "10.5000", "0.0000", 5.25,
         'น้ำดื่ม, 600ML "PROMO"', "DRINKING WATER", None, "2022-02-02 01:00:00"),
        (2, "IV00000000001", None, "C00000001 ", None, -1.5, None, "0.2500", None,
         "line one\nline two", None, "SODA REGULAR", "2022-02-02 01:00:01"),
    ]
    df = spark.createDataFrame(rows, "line_id long, invoice_id string, invoice_date string, customer_code string, "
                               "product_code long, qty double, net_amount string, discount string, unit_price double, "
                               "product_name string, category string, subcategory string, extracted_at string")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.INVOICE_LINES.fields])
    folder = os.path.join(tempfile.mkdtemp(prefix="tw-csv-"), "lines")
    write_csv_export(typed, folder, ["line_id"])
    back = read_csv_table(spark, current_version(spark, folder), schemas.INVOICE_LINES)
    assert back.schema == schemas.INVOICE_LINES
    assert sorted(back.collect()) == sorted(typed.collect())


def test_customer_headers_in_either_spelling(spark):
    folder = tempfile.mkdtemp(prefix="tw-cust-")
    lower = os.path.join(folder, "lower.csv")
    upper = os.path.join(folder, "upper.csv")
    with open(lower, "w", encoding="utf-8") as f:
        f.write(",customercode,salesmancode,latitude,longitude\n0,C00000001 ,S000001,13.5,100.25\n")
    with open(upper, "w", encoding="utf-8") as f:
        f.write(",CustomerCode,SalesmanCode,Latitude,Longitude\n0,C00000001 ,S000001,13.5,100.25\n")
    a = read_csv_table(spark, lower, schemas.CUSTOMER_POINTS).collect()
    b = read_csv_table(spark, upper, schemas.CUSTOMER_POINTS).collect()
    assert a == b
    assert a[0].customer_code == "C00000001 " and a[0].line_id == 0


def test_recommendation_export_round_trip(spark, sf001):
    recs = recommend.recommendations(spark, sf001)
    folder = os.path.join(tempfile.mkdtemp(prefix="tw-recs-"), "recommendations")
    write_recommendations(recs, folder)
    back = read_recommendations(spark, folder)
    keys = ["product_input", "rank"]
    left = recs.orderBy(*keys).collect()
    right = back.orderBy(*keys).collect()
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert (x.product_input, x.rank, x.product_code, x.pi_product_name) == (
            y.product_input, y.rank, y.product_code, y.pi_product_name)
        assert x.cosine_similarity == pytest.approx(y.cosine_similarity, rel=1e-12, abs=1e-12)


def _land(lines, landing, months, start):
    for i, m in enumerate(months, start=start):
        tmp = os.path.join(landing, f"tmp{i}")
        lines.where(F.month("extracted_at") == m).coalesce(1).write.parquet(tmp)
        src = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, src), os.path.join(landing, f"invoice_lines_{i:02d}.parquet"))


def test_daily_dc_sales_resumes_and_updates_late_days(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    master = spark.read.parquet(os.path.join(odd, "customer_master.parquet"))
    landing = tempfile.mkdtemp(prefix="tw-landing-")
    base = tempfile.mkdtemp(prefix="tw-daily-")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    _land(lines, landing, [2, 3, 4], 0)
    st.daily_dc_sales(spark, landing, master, table, ckpt)
    _land(lines, landing, [5, 6, 7, 8, 9], 3)
    result = st.daily_dc_sales(spark, landing, master, table, ckpt)
    assert_same(result, odd, reference_sql("stream_daily_dc_sales"))


def test_ingest_resumes_without_loss_or_copies(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="tw-landing-")
    base = tempfile.mkdtemp(prefix="tw-ingest-")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    _land(lines, landing, [2, 3, 4], 0)
    st.ingested_lines(spark, landing, table, ckpt)
    _land(lines, landing, [5, 6, 7, 8, 9], 3)
    result = st.ingested_lines(spark, landing, table, ckpt)
    st.ingested_lines(spark, landing, table, ckpt)
    assert result.count() == lines.select("line_id").distinct().count()
    assert_same(result, odd, reference_sql("stream_invoice_ingest"))


def test_approx_distinct_customers_within_tolerance(spark, odd):
    got = {r.dc_code: r.approx_customers for r in plans.approx_distinct_customers_by_dc(spark, odd).collect()}
    cols, rows = duck_rows(odd, reference_sql("sales_facts").replace(
        "SELECT * FROM facts", "SELECT dc_code, count(DISTINCT customer_code) FROM facts WHERE dc_code IS NOT NULL GROUP BY 1"))
    exact = dict(rows)
    assert set(got) == set(exact)
    for dc, n in exact.items():
        assert abs(got[dc] - n) <= 0.05 * n


def test_approx_invoice_quantiles_within_rank_tolerance(spark, odd):
    got = {r.dc_code: r for r in plans.approx_invoice_amount_quantiles(spark, odd).collect()}
    sql = reference_sql("sales_facts").replace("SELECT * FROM facts", """,
    it AS (SELECT invoice_id, sum(net_amount) AS t FROM invoice_lines GROUP BY 1)
    SELECT f.dc_code, CAST(it.t AS DOUBLE) FROM (SELECT DISTINCT dc_code, invoice_id FROM facts WHERE dc_code IS NOT NULL) f
    JOIN it USING (invoice_id) WHERE it.t IS NOT NULL""")
    _, rows = duck_rows(odd, sql)
    per_dc = {}
    for dc, total in rows:
        per_dc.setdefault(dc, []).append(total)
    assert set(per_dc) == set(got)
    for dc, values in per_dc.items():
        values.sort()
        n = len(values)
        assert got[dc].invoices == n
        for q, p in ((got[dc].approx_median, 0.5), (got[dc].approx_p90, 0.9)):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_product_totals_resume_across_waves(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="tw-landing-")
    base = tempfile.mkdtemp(prefix="tw-products-")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    _land(lines, landing, [2, 3], 0)
    st.product_totals(spark, landing, table, ckpt)
    _land(lines, landing, [4, 5, 6, 7, 8, 9], 2)
    result = st.product_totals(spark, landing, table, ckpt)
    assert_same(result, odd, reference_sql("stream_product_totals"))


@pytest.mark.parametrize("layout", ["folder", "replaced"])
def test_streams_match_the_source_in_any_layout(spark, odd, layout):
    lines = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-layout-")
    name = os.path.join(landing, "invoice_lines.parquet")
    if layout == "folder":  # part files, latest lines first
        lines.repartitionByRange(4, F.col("extracted_at").desc()).write.parquet(name)
    else:  # tonight's extract takes the place of yesterday's, under its name
        for rows in (lines.where(F.month("extracted_at") < 5), lines):
            parts = tempfile.mkdtemp(prefix="tw-parts-") + "/out"
            rows.coalesce(1).write.parquet(parts)
            os.replace(next(os.path.join(parts, f) for f in os.listdir(parts) if f.endswith(".parquet")), name)
            st.ingested_lines(spark, landing, f"{base}/table", f"{base}/checkpoint")
            st.product_totals(spark, landing, f"{base}/products", f"{base}/products-checkpoint")
    assert_same(st.ingested_lines(spark, landing, f"{base}/table", f"{base}/checkpoint"), odd, reference_sql("stream_invoice_ingest"))
    totals = st.product_totals(spark, landing, f"{base}/products", f"{base}/products-checkpoint")
    assert_same(totals, odd, reference_sql("stream_product_totals"))


def made_up_lines(spark, rows):
    """Lines of (line_id, day extracted, customer, product, amount)."""
    df = spark.createDataFrame(rows, "line_id long, day string, customer_code string, product_code long, amount double")
    given = {"line_id": F.col("line_id"), "invoice_id": F.lit("IV1"), "invoice_date": F.lit("2022-02-01"), "customer_code": F.col("customer_code"),
             "product_code": F.col("product_code"), "net_amount": F.col("amount"), "qty": F.lit(1), "extracted_at": F.col("day")}
    return df.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.INVOICE_LINES.fields]).coalesce(1)


def test_totals_survive_a_stop_between_lines_and_totals(spark, monkeypatch):
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-stops-")
    first, second = (f"{landing}/invoice_lines_{i}.parquet" for i in (1, 2))
    totals = lambda: [tuple(r)[:1] + (float(r.net_amount), r.qty, r.invoices) for r in st.product_totals(spark, landing, f"{base}/t", f"{base}/c").collect()]
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0)]).write.parquet(first)
    assert totals() == [(7, 10.0, 1.0, 1)]
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0), (2, "2022-02-03", "C1", 7, 5.0)]).write.parquet(second)
    with monkeypatch.context() as broken:
        read = st.BatchTable.add

        def stops(self, name, write):
            def half(folder):
                write(folder)
                raise RuntimeError("stopped")

            read(self, name, half)

        broken.setattr(st.BatchTable, "add", stops)
        with pytest.raises(Exception, match="stopped"):
            totals()
    assert totals() == totals() == [(7, 15.0, 2.0, 1)]


def test_new_customers_bring_their_earlier_sales(spark):
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-moves-")
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0), (2, "2022-02-02", "C2", 7, 5.0)]).write.parquet(f"{landing}/invoice_lines.parquet")

    def per_centre(customers):
        master = spark.createDataFrame([(i, *c) for i, c in enumerate(customers)], "line_id long, customer_code string, dc_code string")
        return {r.dc_code: (float(r.net_amount), r.lines) for r in st.daily_dc_sales(spark, landing, master, f"{base}/t", f"{base}/c").collect()}

    assert per_centre([("C1", "D1")]) == {"D1": (10.0, 1), None: (5.0, 1)}
    assert per_centre([("C1", "D2"), ("C2", "D2"), ("C2", "D9")]) == {"D2": (15.0, 2)}


def test_runs_without_new_files_read_no_old_lines(spark, monkeypatch):
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-idle-")
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0)]).write.parquet(f"{landing}/invoice_lines.parquet")
    before = st.product_totals(spark, landing, f"{base}/t", f"{base}/c").collect()
    monkeypatch.setattr(st, "new_lines", None)
    assert st.product_totals(spark, landing, f"{base}/t", f"{base}/c").collect() == before


def test_product_totals_keep_only_the_columns_they_sum(spark):
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-narrow-")
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0)]).write.parquet(f"{landing}/invoice_lines.parquet")
    st.product_totals(spark, landing, f"{base}/t", f"{base}/c")
    kept = spark.read.parquet(f"{base}/t/batches/*/lines").columns
    assert sorted(kept) == ["extracted_at", "invoice_id", "line_id", "net_amount", "product_code", "qty"]


def test_daily_sales_keep_only_the_columns_they_sum(spark):
    landing, base = tempfile.mkdtemp(prefix="tw-landing-"), tempfile.mkdtemp(prefix="tw-narrow-")
    made_up_lines(spark, [(1, "2022-02-02", "C1", 7, 10.0)]).write.parquet(f"{landing}/invoice_lines.parquet")
    master = spark.createDataFrame([(1, "C1", "D1")], "line_id long, customer_code string, dc_code string")
    st.daily_dc_sales(spark, landing, master, f"{base}/t", f"{base}/c")
    kept = spark.read.parquet(f"{base}/t/batches/*/lines").columns
    assert sorted(kept) == ["customer_code", "extracted_at", "invoice_date", "line_id", "net_amount"]
