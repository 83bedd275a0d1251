"""Routing and feeds on small delivered rows built here (all values made up)."""

import datetime as dt
from decimal import Decimal

from pricelens.sources import dbf_feeds, routing, sheet_feeds, text_feeds

T0 = dt.datetime(2026, 12, 1, 8, 0)
LINES = "path string, modified timestamp, line_no int, line string"
SHEETS = ("path string, modified timestamp, sheet_idx int, sheet string, row int, date1904 boolean, "
          "cells array<struct<kind:string,text:string,num:double>>")
FORMATS = "mask string, format string, id1 string, id2 string, kodpost bigint"


def t(s):
    return ("text", s, None)


def n(x):
    return ("number", repr(float(x)), float(x))


E = ("empty", "", None)


def test_routing_masks_archives_and_mapping_files(spark):
    dels = spark.createDataFrame([
        ("drop/d/x_abc.xls", T0), ("drop/d/abc.zip.xls", T0), ("drop/d/ABC_2.csv", T0),
        ("drop/d/abcdef.csv", T0), ("drop/d/TSK_лазурь_1.xls", T0), ("drop/d/other.txt", T0),
    ], "path string, modified timestamp")
    formats = spark.createDataFrame([("abc", "A", None, None, 1), ("abcdef", "B", None, None, 2),
                                     ("*.txt", "C", None, None, 3)], FORMATS)
    rivals = spark.createDataFrame([(1, "Лазурь")], "idrival bigint, namerival string")
    mapping = routing.route_mapping_files(dels, rivals)
    assert [(r.path, r.idrival) for r in mapping.collect()] == [("drop/d/TSK_лазурь_1.xls", 1)]
    routed = {r.path: (r.mask, r.format) for r in routing.route_files(dels, formats, mapping).collect()}
    assert routed == {"drop/d/x_abc.xls": ("abc", "a"), "drop/d/ABC_2.csv": ("abc", "a"),
                      "drop/d/abcdef.csv": ("abcdef", "b"), "drop/d/other.txt": ("*.txt", "c")}


def _routed(spark, path, mask, fmt):
    return spark.createDataFrame([(path, T0, mask, fmt)], "path string, modified timestamp, mask string, format string")


def test_platform_list_stock_value_threshold(spark):
    path = "drop/d/ia_price_1.csv"
    lines = spark.createDataFrame([
        (path, T0, 0, '"GCCODE";"PRICE";"STOCK";"SUP_ID";"PRICE_ID";"LEVEL"'),
        (path, T0, 1, '"000001";"100,00";"2";"7";"1";"1"'),
        (path, T0, 2, '"000002";"100,00";"3";"7";"1";"2"'),
        (path, T0, 3, '"000003";"100,00";"2,5";"7";"1";"1"'),
        (path, T0, 4, '"000004";"100,00";"3";"7";"1";""'),
    ], LINES)
    out = text_feeds.feed_iacsv(lines, _routed(spark, path, "ia_price", "iacsv"), dt.date(2027, 1, 1))
    got = [(r.code, r.price, r.lvl, r.qnt, r.dateprice) for r in out.offers.collect()]
    assert got == [("000002", Decimal("100.00"), 2, 3, dt.date(2027, 1, 1))]
    assert [r.reason for r in out.rejects.collect()] == ["bad_level"]


def test_missing_stock_column_is_noted(spark):
    path = "drop/d/ia_price_2.csv"
    lines = spark.createDataFrame([(path, T0, 0, '"GCCODE";"PRICE";"SUP_ID";"PRICE_ID"'),
                                   (path, T0, 1, '"000001";"900";"7";"1"')], LINES)
    out = text_feeds.feed_iacsv(lines, _routed(spark, path, "ia_price", "iacsv"), dt.date(2027, 1, 1))
    assert out.offers.count() == 0
    assert [r.note for r in out.notes.collect()] == ["no STOCK column"]


def test_regional_report_matrix(spark):
    path = "drop/d/fe_1.xls"
    rows = [
        [t("Отчет от 02.12.2026"), E, E, E, E],
        [E] * 5, [E] * 5,
        [t("Регион: Юг "), E, E, E, E],
        [t("Наим"), t("Коды"), t("Произв"), t("Мин цена"), t("Аптека")],
        [t(" Аспирин "), t("000001, 000002"), t("Завод"), n(99.5), t(" А-1 ")],
        [t("Бинт"), n(1234567), t("Фабрика"), n(10), t("А-2")],
    ]
    sheets = spark.createDataFrame([(path, T0, 0, "Лист1", i, False, r) for i, r in enumerate(rows)], SHEETS)
    products = spark.createDataFrame([(1, "000001", 14745601, 14745601, None), (2, "234567", 14745601, 14745601, None)],
                                     "id bigint, code string, class int, type int, pid bigint")
    old = spark.createDataFrame([(2, 1, "Бинт", "Фабрика", None)],
                                "id bigint, pid bigint, ext_prodid string, ext_mfid string, lastupd timestamp")
    out = sheet_feeds.feed_fefivemin(sheets, _routed(spark, path, "fe", "fefivemin"), old, products)
    staged = [(r.code, r.price, r.id1, r.id2, r.dateprice) for r in out.offers.collect()]
    # Only the row whose (name, maker) was already known resolves in this batch.
    assert staged == [("234567", Decimal("10.00"), "Юг", "А-2", dt.date(2026, 12, 2))]
    learned = sorted((r.id, r.pid, r.ext_prodid, r.ext_mfid, r.touch) for r in out.platform_keys.collect())
    assert learned == [(1, 4, "Аспирин", "Завод", False), (2, 4, "Бинт", "Фабрика", False)]


def test_dealer_workbook_links_owner_rows(spark):
    path = "drop/d/medline_1.xls"

    def row(price, dealer, ean, code, prod, maker):
        cells = [E] * 39
        cells[1], cells[4], cells[18], cells[28] = n(price), t(dealer), t(ean), t(code)
        cells[37], cells[38] = n(prod), n(maker)
        return cells

    rows = [[E] * 39,
            row(50, "Мы", "460", "000001", 11, 21),
            row(55, "Дилер-1", "", "D-9", 11, 21),
            row(60, "Дилер-1 ", "", "D-8", 12, 22),
            row(70, "Чужой", "460", "D-7", 11, 21)]
    sheets = spark.createDataFrame([(path, T0, 0, "Лист1", i, False, r) for i, r in enumerate(rows)], SHEETS)
    formats = spark.createDataFrame([("medline", "medlineklg", "Дилер-1", None, 5)], FORMATS)
    links = spark.createDataFrame([(5, 3, 50, None)], "kodpost bigint, idrival bigint, idrivalfilial bigint, lastupd date")
    platforms = spark.createDataFrame([(9, "МедЛайн")], "id bigint, name string")
    products = spark.createDataFrame([(1, "000001", 14745601, 14745601, None)], "id bigint, code string, class int, type int, pid bigint")
    empty_rc = spark.createDataFrame([], "id bigint, extcode string, idrival bigint, lastupd timestamp")
    empty_pc = spark.createDataFrame([], "id bigint, pid bigint, ext_prodid string, ext_mfid string, lastupd timestamp")
    out = sheet_feeds.feed_medlineklg(
        sheets, _routed(spark, path, "medline", "medlineklg"), formats, links, empty_rc, platforms, empty_pc, products,
        dt.date(2027, 1, 1), dt.datetime(2027, 1, 1), own_dealer="Мы")
    assert sorted((r.id, r.extcode, r.idrival) for r in out.rival_keys.collect()) == [(1, "D-9", 3)]
    assert sorted((r.id, r.pid, r.ext_prodid, r.ext_mfid) for r in out.platform_keys.collect()) == [(1, 9, "11", "21")]
    # The dealer row with the stripped name is read but joins no source (unstripped name).
    got = sorted((r.code, r.price, r.id1) for r in out.offers.collect())
    assert got == [("000001", Decimal("55.00"), "Дилер-1")]


CODES = "id bigint, pid bigint, ext_prodid string, ext_mfid string, lastupd timestamp"
RIVAL_CODES = "id bigint, extcode string, idrival bigint, lastupd timestamp"
PRODUCTS = "id bigint, code string, class int, type int, pid bigint"
LINKS = "kodpost bigint, idrival bigint, idrivalfilial bigint, lastupd date"
DAY = dt.date(2027, 1, 1)


def _sheets(spark, path, *sheets):
    return spark.createDataFrame(
        [(path, T0, i, f"Лист{i}", r, False, cells) for i, rows in enumerate(sheets) for r, cells in enumerate(rows)], SHEETS)


def _addresses(out):
    return sorted((r.sheet_idx, r.row, r.reason) for r in out.rejects.distinct().collect())


def test_pharmacy_chain_matrix(spark):
    path = "drop/d/chain_1.xlsx"
    blank = [E] * 10
    names = [E] * 6 + [t("А"), t("Б"), t("В"), E]
    dates = [E] * 6 + [t("05.12.2026"), t("6.12.2026"), t("нет"), E]
    rows = [blank, blank, blank, names, dates, blank,
            [n(1), t("х"), n(123), t("001"), t("002"), E, n(10.555), t("20"), n(7), E],
            [n(2), t("х"), t("000045"), E, E, n(99), E, n(30), E, E],
            [n(3), t("х"), E, E, E, E, n(40), n(50), E, E]]
    out = sheet_feeds.feed_pharmmarket(_sheets(spark, path, rows), _routed(spark, path, "chain", "pharmmarket"), DAY)
    assert sorted((r.code, r.price, r.id1, r.dateprice) for r in out.offers.collect()) == [
        ("000045", Decimal("30.00"), "Б", dt.date(2026, 12, 6)), ("000123", Decimal("10.56"), "А", dt.date(2026, 12, 5))]
    assert _addresses(out) == [(0, 6, "bad_date")]


def test_platform_matrix(spark):
    path = "drop/d/farmnet_1.xlsx"
    rows = [[E, E, E, E, t("Юг"), t("Север")],
            [n(501), t("000001"), E, n(3), n(10), n(0)],
            [t("502"), n(2), E, E, n(20), t("30")],
            [t("?"), t("000001"), E, E, n(40), n(50)]]
    platforms = spark.createDataFrame([(7, "ФармНет"), (8, "фармнет ")], "id bigint, name string")
    products = spark.createDataFrame([(1, "000001", 1, 1, None), (2, "000002", 1, 1, None), (3, "000003", 1, 1, None)], PRODUCTS)
    known = spark.createDataFrame([(3, 7, "501", "x", None), (3, 8, "502", "", None)], CODES)
    out = sheet_feeds.feed_farmnet(_sheets(spark, path, rows), _routed(spark, path, "farmnet", "farmnet"), platforms, known, products, DAY)
    assert [(r.code, r.price, r.id1) for r in out.offers.collect()] == [("000003", Decimal("10.00"), "Юг")]
    assert sorted((r.id, r.pid, r.ext_prodid, r.ext_mfid) for r in out.platform_keys.distinct().collect()) == [(1, 7, "501", ""), (2, 7, "502", "")]
    assert _addresses(out) == [(0, 3, "bad_platform_code")]


def test_supplier_records(spark):
    rows = spark.createDataFrame([
        ("f", T0, 0, "П", Decimal("10.50"), "77", "c1", DAY), ("f", T0, 1, "П", Decimal("11"), "", "c1", DAY),
        ("f", T0, 2, "П", None, "", "c2", DAY), ("f", T0, 3, "П", Decimal("12"), None, "c1", None), ("f", T0, 4, "Ч", Decimal("13"), "", "c1", DAY),
    ], "path string, modified timestamp, rec_no int, name string, pricerub decimal(18,2), own_code string, codepost string, pricedata date")
    formats = spark.createDataFrame([("m", "unico", "П", None, 5)], FORMATS)
    links = spark.createDataFrame([(5, 3, 50, None)], LINKS)
    codes = spark.createDataFrame([(1, "c1", 3, None), (2, "c1", 3, None), (1, "c2", 4, None)], RIVAL_CODES)
    products = spark.createDataFrame([(1, "000001", 1, 1, None), (2, "000002", 1, 1, None)], PRODUCTS)
    out = dbf_feeds.feed_unico(rows, _routed(spark, "f", "m", "unico"), formats, links, codes, products)
    assert sorted(((r.code, r.price, r.id1, r.extcode) for r in out.offers.collect()), key=str) == sorted([
        ("77", Decimal("10.50"), "П", "c1"), ("000001", Decimal("11.00"), "П", "c1"), ("000002", Decimal("11.00"), "П", "c1"),
        (None, None, "П", "c2"), (None, Decimal("13.00"), "Ч", "c1")], key=str)
    assert _addresses(out) == [(None, 3, "no_date")]


def test_platform_exports(spark):
    def rec(i, supplier, product, price, code, least=1, note=None):
        return ("f", T0, i, supplier, product, 5, Decimal(price), code, least, note)

    rows = spark.createDataFrame([
        rec(0, 900, 11, "9", "000001"), rec(1, 900, 12, "9", "000002", note="Уценка"),
        rec(2, 501, 11, "20", "a", 2), rec(3, 501, 11, "30", "a", 1), rec(4, 501, 11, "31", "a", 1), rec(5, 501, 11, "1", "a", None),
        rec(6, 501, 99, "40", "known"), rec(7, 501, 11, "0", "b"), rec(8, 777, 11, "5", "a"), rec(9, 501, 11, "2", "c", note="Срок до мая"),
    ], "path string, modified timestamp, rec_no int, id_p bigint, id_name bigint, id_mak bigint, price0 decimal(18,2), kod string, zakaz_min int, cnote string")
    formats = spark.createDataFrame([("m", "sklit_client", "501", None, 5)], FORMATS)
    links = spark.createDataFrame([(5, 3, 50, None)], LINKS)
    rivals = spark.createDataFrame([(2, "known", 3, None)], RIVAL_CODES)
    platforms = spark.createDataFrame([(3, "Склит")], "id bigint, name string")
    codes = spark.createDataFrame([(1, 3, "11", "5", None)], CODES)
    products = spark.createDataFrame([(1, "000001", 1, 1, None), (2, "000002", 1, 1, None)], PRODUCTS)
    feed = lambda own: dbf_feeds.feed_sklit_client(
        rows, _routed(spark, "f", "m", "sklit_client"), formats, links, rivals, platforms, codes, products, own, DAY)
    out = feed(900)
    assert sorted((r.code, r.price, r.id1, r.extcode) for r in out.offers.collect()) == [
        ("000001", Decimal("30.00"), "501", "a"), ("000002", Decimal("40.00"), "501", "known")]
    assert [(r.id, r.pid, r.ext_prodid, r.ext_mfid, r.touch) for r in out.platform_keys.collect()] == [(1, 3, "11", "5", True)]
    assert feed(None).offers.count() == feed(None).platform_keys.count() == 0 and feed(None).notes.count() == 1


def test_quoted_fields_may_hold_separators(spark):
    path = "drop/d/ia_price_3.csv"
    lines = ['"GCCODE";"SUP_ID";"PRICE";"STOCK";"PRICE_ID";"SELLER_CODE"',
             '"a;b";7;"100,5";9;"1";";"', 'c;"7;;""x""";"100";9;1;""', '"d;7;"100";9;1;x', ';"";900;"9";;"y"z"']
    rows = spark.createDataFrame([(path, T0, i, x) for i, x in enumerate(lines)], LINES)
    out = text_feeds.feed_iacsv(rows, _routed(spark, path, "ia_price", "iacsv"), DAY)
    assert sorted((r.code, r.id1, r.price, r.extcode) for r in out.offers.collect()) == [
        ("", "", Decimal("900.00"), 'y"z'), ('"d', "7", Decimal("100.00"), "x"), ("a;b", "7", Decimal("100.50"), ";"), ("c", '7;;""x""', Decimal("100.00"), "")]


def test_rejects_have_exact_addresses(spark):
    """Bad cells count for their row, a bad sheet for itself."""
    path = "drop/d/metr_1.xlsx"
    rows = [[E] * 11 + [t("А"), E, t("Б")], [E] * 11 + [t("never"), E, t("never")], [E],
            [t("1")] + [E] * 10 + [n(5), E, n(6)], [t("2")] + [E] * 10 + [n(5), E, n(6)]]
    out = sheet_feeds.feed_iametr(_sheets(spark, path, rows, rows), _routed(spark, path, "metr", "iametr"), DAY)
    assert _addresses(out) == [(s, r, "bad_date") for s in (0, 1) for r in (3, 4)] and out.offers.count() == 0

    path = "drop/d/fivemin_1.xls"
    formats = spark.createDataFrame([("fivemin", "iafivemin", "x", "2", 1)], FORMATS)
    good = [[t("Отчет создан 02.12.2026 08:00:00")], *[[E]] * 6, [t("1"), n(5)]]
    sheets = _sheets(spark, path, good, [[t("Отчет")], *good[1:]], [[E]], good)
    out = sheet_feeds.feed_iafivemin(sheets, _routed(spark, path, "fivemin", "iafivemin"), formats, DAY)
    assert _addresses(out) == [(1, None, "bad_banner_date"), (2, None, "bad_banner_date")] and out.offers.count() == 2


def test_no_shuffle_follows_unpivoting(spark):
    """Cells are paired with their header before they become rows, and carry no other cells."""
    plan = sheet_feeds.numeric_cells(spark.createDataFrame([], SHEETS))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "Join" not in above and "Join" in below
    assert "cells#" not in above


def test_dealer_workbooks_without_the_owners_name(spark):
    path = "drop/d/medline_2.xls"
    cells = [E] * 39
    cells[1], cells[4], cells[28], cells[37], cells[38] = n(5), t("Д"), t("k"), n(1), n(2)
    out = sheet_feeds.feed_medlineklg(
        _sheets(spark, path, [[E]], [[E], cells]), _routed(spark, path, "m", "medlineklg"), spark.createDataFrame([("m", "medlineklg", "Д", None, 5)], FORMATS),
        spark.createDataFrame([(5, 3, 50, None)], LINKS), spark.createDataFrame([(1, "k", 3, None)], RIVAL_CODES),
        spark.createDataFrame([(9, "МедЛайн")], "id bigint, name string"), spark.createDataFrame([], CODES),
        spark.createDataFrame([(1, "000001", 1, 1, None)], PRODUCTS), DAY, dt.datetime(2027, 1, 1), None)
    assert [r.code for r in out.offers.collect()] == ["000001"] and out.platform_keys.count() == 0 and out.notes.count() == 1
