from orchard.sources import lines as L


def lines_df(spark, values):
    return spark.createDataFrame([("f.txt", i + 1, v) for i, v in enumerate(values)],
                                 "file string, line_no long, value string")


def valid_values(parsed):
    return [r["value"] for r in parsed.where("_ok").orderBy("line_no").collect()]


def test_pref_lines(spark):
    # Made-up preference lines, most of them deliberately broken.
    values = ["u1,i1,5", " u2 , i2 , 2.5  ", "u3,i3,1\r", "user,item,pref", "u9,i9,NaN", "u1,i1,-inf",
              "u1,i1,1e400", "u1,i1,", ",i1,1", "u1,,1", "u1;i1;1", "u1,i1,1,extra", "#comment", "",
              "\t", "U1,é,+1.5e-1", "u1,i1,.5", "u1,i1,abc", "u1,i1,1.0d"]
    parsed = L.parse_pref_lines(lines_df(spark, values))
    assert valid_values(parsed) == ["u1,i1,5", " u2 , i2 , 2.5  ", "u3,i3,1\r", "U1,é,+1.5e-1", "u1,i1,.5"]
    rows = {r["line_no"]: (r["user_id"], r["item_id"], r["pref"]) for r in parsed.where("_ok").collect()}
    assert rows[2] == ("u2", "i2", 2.5) and rows[16] == ("U1", "é", 0.15)
    assert parsed.count() == len(values)


def test_svm_lines(spark):
    values = ["1 3:5 10:2 ", "0", "0 1:1 692:3", "1 0:4", "1 693:1", "0 5:1 3:2", "-1 2:1", "2 1:1",
              "1 2:x", "", "1 2:1:3", "0 4:1 4:2"]
    parsed = L.parse_svm_lines(lines_df(spark, values))
    assert valid_values(parsed) == ["1 3:5 10:2 ", "0", "0 1:1 692:3"]
    first = parsed.where("line_no = 1").first()
    assert first["indices"] == [2, 9] and first["values"] == [5.0, 2.0] and first["size"] == 692


def test_dense_count_observation_point_topic_and_basket_lines(spark):
    dense = L.parse_dense_lines(lines_df(spark, ["1,1 2 3 4 5 6 7 8", "1,1  2 3 4 5 6 7 8", "1,1 2 3 4 5 6 7",
                                                  "1,1 2 NA 4 5 6 7 8", "\r", "1,1,2 3 4 5 6 7 8 9"]))
    assert valid_values(dense) == ["1,1 2 3 4 5 6 7 8", "1,1  2 3 4 5 6 7 8"]
    counts = L.parse_count_lines(lines_df(spark, ["2.0,0 1 2 3 4 5 6 7 8 9 10 11", "2,0 1 2 3 4 5 6 7 8 9 10 11",
                                                   "2.5,0 1 2 3 4 5 6 7 8 9 10 11", "1,0 -1 2 3 4 5 6 7 8 9 10 11",
                                                   "label,c1", "a,0 1 2 3 4 5 6 7 8 9 10 11"]))
    assert len(valid_values(counts)) == 2
    obs = L.parse_observation_lines(lines_df(spark, ["0.5,0.25", "0.5", "0.5,0.2,1", ",0.1", "x,1", " 1 , 2 "]))
    assert valid_values(obs) == ["0.5,0.25", " 1 , 2 "]
    pts = L.parse_point_lines(lines_df(spark, ["1 2 3 4 5", "1\t2 3 4 5 ", "1 2 3 4", "nan 1 2 3 4", " "]))
    assert valid_values(pts) == ["1 2 3 4 5", "1\t2 3 4 5 "]
    topics = L.parse_topic_lines(lines_df(spark, [" ".join(["1"] * 30), " ".join(["1"] * 3), "a " * 30, ""]))
    assert len(valid_values(topics)) == 1
    baskets = L.parse_basket_lines(lines_df(spark, ["b a  b ", "", "  ", "É e"]))
    got = [r["items"] for r in baskets.where("_ok").orderBy("line_no").collect()]
    assert got == [["a", "b"], ["e", "É"]]


def test_scan_writes_quarantine_and_keeps_every_line(spark):
    values = ["u1,i1,1", "bad", "u2,i2,2", "", "u1,i1,1"]
    scan = L.scan(spark, L.parse_pref_lines(lines_df(spark, values)), "test_scan")
    assert scan.rows.count() == 3
    assert sorted(r["value"] for r in scan.quarantine.collect()) == ["", "bad"]
    assert scan.rows.count() + scan.quarantine.count() == len(values)


def test_text_files_round_trip_with_line_numbers(spark, tmp_path):
    from orchard.sources.text_files import read_text_lines

    # Made-up file contents: blank lines, a carriage return, spaces and non-ASCII text.
    files = {
        "a.txt": [f"line {i} " + "x" * (i % 7) for i in range(200)] + ["", "tail\r", "  ", "é ﬁ 猫"],
        "b.txt": ["only", "", "two lines"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["value"]
    for name, lines in files.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(lines)}
