"""End-to-end tests of the order and web log text reports against hand-computed results.

All customers and clients are synthetic.
"""

from tests.building import read_lines, make_access_log_line, write_file
from trailsift.operators.covisits import ANCHOR
from trailsift.plans.covisitation import write_covisit_confidence
from trailsift.plans.customers import write_frequent_customers
from trailsift.plans.similarity import write_similar_users

ORDERS = """\
1|Alice|x|1995-03-01
1|Alice|x|1995-12-31
1|Alice|x|1996-01-01
01|Alice|x|1994-07-04\r
1|Alicia|x|1995-01-01
2|Bob|x|1992-02-02
2|Bob|x|1992-02-02
2|Bob|x|1993-01-01|
3|Cy|1995-01-01
"""


def test_customer_report_is_sorted_and_rerun_overwrites_only_the_report(
    spark, tmp_path
):
    write_file(tmp_path / "in" / "nested" / "extract.txt", ORDERS)
    write_file(tmp_path / "out" / "notes.txt", "keep me")
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    report_dir = tmp_path / "out" / "frequent_customers"

    write_frequent_customers(spark, *paths, min_count=1)
    assert read_lines(report_dir) == ["1\tAlice\t3", "2\tBob\t2", "1\tAlicia\t1"]
    write_frequent_customers(spark, *paths, before_year=1997, min_count=2)
    assert read_lines(report_dir) == ["1\tAlice\t4", "2\tBob\t2"]
    write_frequent_customers(spark, *paths)
    assert read_lines(report_dir) == []
    assert (tmp_path / "out" / "notes.txt").read_text() == "keep me"


def test_confidence_counts_distinct_clients_and_omits_zeros(spark, tmp_path):
    lines = [
        *(
            make_access_log_line("u1", url)
            for url in (f"/img/{ANCHOR}", "/img/a.jpg", "/other/a.jpg", "/D.JPG")
        ),
        make_access_log_line("u1", "/img/b.jpg?x=1", method="POST"),
        'u4 - - "GET',
        *(make_access_log_line("u2", url) for url in ("/img/a.jpg", "/img/c.jpg")),
        make_access_log_line("u3", "/img/a.jpg"),
        make_access_log_line("u3", f"/img/{ANCHOR}", method="HEAD"),
    ]
    log_path = write_file(tmp_path / "access.log", "\n".join(lines))
    output_dir = tmp_path / "out"

    write_covisit_confidence(spark, log_path, str(output_dir))
    assert sorted(read_lines(output_dir)) == [f"a.jpg\t{1 / 3}", "b.jpg?x=1\t1.0"]
    write_covisit_confidence(spark, log_path, str(output_dir), anchor="c.jpg")
    assert read_lines(output_dir) == [f"a.jpg\t{1 / 3}"]


def test_similar_users_are_sorted_by_descending_score_with_identical_users_last(
    spark, tmp_path
):
    pages_by_user = {
        "9": [1, *range(1, 12)],
        "10": range(1, 12),
        "7": range(1, 13),
        "5": [*range(1, 11), 999],
        "3": range(101, 112),
    }
    lines = (
        make_access_log_line(user, f"/p/{page}")
        for user, pages in pages_by_user.items()
        for page in pages
    )
    log_path = write_file(tmp_path / "logs" / "access.log", "\n".join(lines))
    entries = [
        "999 /p/1",
        "not an entry",
        *(f"{page} /p/{page}" for page in range(1, 201)),
    ]
    dictionary_path = write_file(tmp_path / "urls.txt", "\n".join(entries))

    write_similar_users(
        spark, log_path, dictionary_path, str(tmp_path / "out"), seed=7, band_size=1
    )
    assert read_lines(tmp_path / "out") == [
        "0.91667\t7\t9",
        "0.91667\t10\t7",
        "-1.00000\t10\t9",
    ]
