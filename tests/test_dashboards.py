"""The dashboard refresh: every sheet follows the shared filters; whole invoices and top sets do not."""

import os
import tempfile

import pytest

from tradewind.plans import sales
from tradewind.sources.versions import current_version

START, END, CENTRES = "2022-03-01", "2022-04-30", ("D100", "D499")


def test_sheets_follow_the_shared_filters(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="tw-dashboards-")
    index = {r.sheet: r["rows"] for r in sales.dashboard_refresh(spark, data_dir, out, START, END, CENTRES).collect()}

    def sheet(name):
        return spark.read.parquet(os.path.join(current_version(spark, os.path.join(out, "dashboards")), name)).toPandas()

    facts = sales.sales_facts(spark, data_dir).toPandas()
    days = facts.invoice_date.astype(str)
    kept = facts[(days >= START) & (days <= END) & facts.dc_code.between(*CENTRES)]
    amount = float(kept.net_amount.dropna().sum())
    assert 0 < len(kept) < len(facts)
    assert float(sheet("total_sales").net_amount[0]) == pytest.approx(amount)
    assert float(sheet("category_mix").net_amount.sum()) == pytest.approx(amount)
    monthly = sheet("monthly_category_sales")
    assert set(monthly.month) == {3, 4}

    units = facts.groupby("invoice_id").qty.sum()
    inside = kept.invoice_id.dropna().unique()
    assert sheet("median_invoice_qty").median_qty[0] == pytest.approx(units[inside].median())
    regions = sheet("region_table")
    assert regions[regions.level == 3].invoice_qty_median.iloc[0] == pytest.approx(units[inside].median())

    pairs = facts[["dc_code", "invoice_id"]].dropna().drop_duplicates()
    pairs["units"] = pairs.invoice_id.map(units)
    top = pairs.groupby("dc_code").units.sum().nlargest(3)
    shown = sheet("top_dcs_by_qty").set_index("dc_code").invoice_qty
    assert set(shown.index) == set(top.index)
    for centre in top.index:
        mine = pairs[(pairs.dc_code == centre) & pairs.invoice_id.isin(kept[kept.dc_code == centre].invoice_id)]
        assert shown[centre] == pytest.approx(mine.units.sum())

    assert set(sheet("recommendations").product_code) <= set(kept.product_code.dropna())
    assert all(len(sheet(name)) == rows for name, rows in index.items())
