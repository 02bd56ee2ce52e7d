"""Tests that split file reads match Python's whole-file parsers, regardless of split boundaries.

All input files are synthetic, and many are deliberately corrupted.
"""

import csv
import io
import json
import random
import re
import tracemalloc
from itertools import pairwise
from xml.etree import ElementTree

import pytest

from statlens.sources import ranges
from statlens.sources.delimited import BROKEN_QUOTING, Dialect, read_delimited
from statlens.sources.dumps import read_dumps
from statlens.sources.folders import SPLIT_BYTES, Folder, RecordParser, read_lines
from statlens.sources.json_files import parse_json_arrays, parse_json_records
from statlens.sources.xml_files import parse_xml_records, stream_children
from tests.support import assert_rows

SPLIT_SIZES = [3, 64, SPLIT_BYTES]
FILE_NO_EXPR = r"int(regexp_extract(path, '([0-9]+)\\.[a-z]+$', 1))"


def write_input_files(base_dir, texts, extension):
    (base_dir / "in bäx%").mkdir()
    for file_no, text in enumerate(texts):
        (base_dir / "in bäx%" / f"{file_no}.{extension}").write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return str(base_dir)


def random_string(rng, alphabet, length_limit=9):
    return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))


def make_corrupted_copies(rng, text, count):
    """Return copies of the text that are truncated or have one character dropped or duplicated."""
    offsets = [rng.randrange(len(text)) for _ in range(count)]
    return [
        text[:offset] + rng.choice(["", text[offset + 1 :], text[offset - 1 :]])
        for offset in offsets
    ]


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_read_lines_splits_on_lf_cr_and_crlf(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    texts = [random_string(rng, 'aä"\r\r\n', 90) for _ in range(40)] + [
        "".join(f"{n}\r" for n in range(300)),
        "",
        "\r\n",
    ]
    result_df = read_lines(
        spark, write_input_files(tmp_path, texts, "txt"), split_bytes=split_bytes
    )
    expected = [
        (file_no, *line)
        for file_no, text in enumerate(texts)
        for line in enumerate(text.splitlines(), 1)
    ]
    assert_rows(result_df.selectExpr(FILE_NO_EXPR, "line_no", "line"), expected)


def test_cr_only_file_is_read_by_multiple_tasks(spark, tmp_path, either_size):
    lines_df = read_lines(
        spark,
        write_input_files(tmp_path, ["".join(f"{n}\r" for n in range(1, 5001))], "txt"),
        split_bytes=2000,
    )
    with_task_df = lines_df.selectExpr("*", "spark_partition_id() AS task")
    assert_rows(
        with_task_df.selectExpr("count_if(line_no = line)", "count(DISTINCT task) > 1"),
        [(5000, True)],
    )


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_quoted_fields_span_lines_and_split_boundaries(spark, tmp_path, split_bytes):
    rng, texts, expected = random.Random(1), [], []
    for file_no, line_terminator in enumerate(["\n", "\r\n"]):
        notes = [random_string(rng, 'ä,"\\ \r\n\n') for _ in range(150)] + [
            'x\nno,note\n7,"looks like a record"\n' * 20
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=line_terminator, quoting=csv.QUOTE_NONNUMERIC
        )
        writer.writerows([("no", "two\nlines"), *enumerate(notes)])
        texts.append(buffer.getvalue().removesuffix("\r\n"))
        expected += [
            (file_no, index + 2, None, index, note or None)
            for index, note in enumerate(notes)
        ]
    input_dir = write_input_files(tmp_path, texts, "csv")
    result_df = read_delimited(
        spark, input_dir, None, Dialect(multiline=True), split_bytes=split_bytes
    )
    assert_rows(
        result_df.selectExpr(FILE_NO_EXPR, "line_no", "problem", "no", "`two\nlines`"),
        expected,
    )


@pytest.mark.parametrize("split_bytes", [4, SPLIT_BYTES])
def test_unbalanced_quote_invalidates_only_its_own_record(spark, tmp_path, split_bytes):
    input_dir = write_input_files(
        tmp_path,
        [
            'no,note\n1,5" disk\n2,"two\nlines"\n3,"a"b"c\n4,fine\n5,"never closed\n6,x\n'
        ],
        "csv",
    )
    result_df = read_delimited(
        spark,
        input_dir,
        "no int, note string",
        Dialect(multiline=True),
        split_bytes=split_bytes,
    )
    malformed_rows = [
        (line, BROKEN_QUOTING)
        for line in ('1,5" disk', '3,"a"b"c', '5,"never closed\n6,x\n')
    ]
    assert_rows(
        result_df.select("line", "problem"),
        [*malformed_rows, ('2,"two\nlines"', None), ("4,fine", None)],
    )


@pytest.mark.parametrize(
    ("split_bytes", "separator"), [(1, ","), (7, "§"), (SPLIT_BYTES, ";")]
)
def test_record_boundaries_match_csv_reader_for_arbitrary_quoting(
    spark, tmp_path, either_size, split_bytes, separator
):
    rng, expected = random.Random(4), []
    texts = [
        random_string(rng, f'ç"""\n{separator}', 150) + '"x"\n' for _ in range(30)
    ] + ['"' * 201 + '\n"\na\n']
    for file_no, text in enumerate(texts):
        lines = text.split("\n")
        reader = csv.reader(io.StringIO(text), delimiter=separator)
        line_ranges = pairwise([0, *[reader.line_num for _ in reader]])
        expected += [
            (file_no, record_no, "\n".join(lines[start:end]))
            for record_no, (start, end) in enumerate(line_ranges, 1)
        ]
    expected += [(len(texts), 1, '\ufeff"a\nb"'), (len(texts), 2, "c")]
    input_dir = write_input_files(tmp_path, [*texts, '\ufeff"a\nb"\nc'], "csv")
    result_df = read_lines(
        spark,
        input_dir,
        lone_cr=False,
        field_separator=separator,
        split_bytes=split_bytes,
    )
    assert_rows(result_df.selectExpr(FILE_NO_EXPR, "line_no", "line"), expected)


def test_oversized_record_raises_instead_of_truncating(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "LONGEST_RECORD", 50)
    with pytest.raises(Exception, match="record of over 50 bytes"):
        read_lines(
            spark, write_input_files(tmp_path, ["x" * 99], "txt"), split_bytes=10
        ).collect()


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_parses_json_records_and_flags_malformed_files(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    records = [
        {"s": random_string(rng, 'ä,"\\\\[]{}'), "deep": [[n, {"s": "]"}]]}
        for n in range(40)
    ] + [{"s": "\\" * 300}]
    texts = [
        json.dumps(records, ensure_ascii=False),
        json.dumps(records, indent=1),
        " [  \n  ] ",
        "[{},  ,{}]",
    ]
    texts += [
        "[{},{},   ]",
        "[   ,{}]",
        "[{}] [{},{}]",
        "[{},{}],",
        '{"a":{},"b":{}}',
        "[{},{}}",
        "[{},7,{}]",
        "     ",
    ]
    texts += make_corrupted_copies(rng, json.dumps(records[:4]), 60)
    expected = []
    for file_no, text in enumerate(texts):
        try:
            expected += [
                (file_no, False, record_no, record.get("s"))
                for record_no, record in enumerate(json.loads(text), 1)
            ]
        except (ValueError, AttributeError):
            expected.append((file_no, True, None, None))
    result_df = parse_json_records(
        Folder.open(
            spark, write_input_files(tmp_path, texts, "json"), "*", split_bytes
        ),
        "s string",
    )
    assert_rows(
        result_df.selectExpr(FILE_NO_EXPR, "problem IS NOT NULL", "record_no", "s"),
        expected,
    )


def test_empty_inner_arrays_preserve_row_numbering_across_splits(
    spark, tmp_path, either_size
):
    rows = [list(range(n % 3)) for n in range(60)]
    result_df = parse_json_arrays(
        Folder.open(
            spark,
            write_input_files(tmp_path, [json.dumps(rows)], "json"),
            split_bytes=16,
        )
    )
    assert_rows(
        result_df.drop("path"),
        [
            (None, row_no, cell + 1, cell)
            for row_no, row in enumerate(rows, 1)
            for cell in row
        ],
    )


@pytest.mark.parametrize("split_bytes", [7, 64, SPLIT_BYTES])
def test_parses_xml_records_and_flags_malformed_files(spark, tmp_path, split_bytes):
    films = "".join(
        f'<film no="{n}"><title>Nr. {n} &amp; ü</title></film>\n' for n in range(12)
    )
    false_boundaries = [
        "<!-- <film> </film> -->",
        "<film><title><![CDATA[<film> ]]></title></film>",
        f"<box>{films}</box>",
    ]
    texts = [
        f"<films>{films}{fragment * 3}{films}<film/></films><!-- <film> -->"
        for fragment in ["", *false_boundaries]
    ]
    texts += [
        f'<!DOCTYPE film [<!ENTITY e "<film/>">]><film>{films}&e;{films}</film>',
        f"<films>{' ' * 99}</films>",
    ]
    texts += [
        f'<x:all xmlns:x="urn:x">{films}</x:all>',
        f"<a>{films}</a><a>{films}</a>",
        f"<a>{films}</b>",
        " " * 99,
    ]
    texts += make_corrupted_copies(random.Random(3), f"<films>{films}</films>", 25)
    texts = [text.encode() for text in texts] + [texts[0].encode("utf-16")]
    texts.append(
        f'<?xml version="1.0" encoding="ISO-8859-1"?><fünf>{films}</fünf>'.encode(
            "latin-1"
        )
    )
    expected = []
    for file_no, text in enumerate(texts):
        try:
            elements = ElementTree.fromstring(text).findall("film")
            expected += [
                (file_no, False, record_no, film.findtext("title"))
                for record_no, film in enumerate(elements, 1)
            ]
        except ElementTree.ParseError:
            expected.append((file_no, True, None, None))
    folder = Folder.open(
        spark, write_input_files(tmp_path, texts, "xml"), split_bytes=split_bytes
    )
    result_df = parse_xml_records(folder, "film", "title string", trim=False)
    assert_rows(
        result_df.selectExpr(FILE_NO_EXPR, "problem IS NOT NULL", "record_no", "title"),
        expected,
    )


def test_invalid_xml_split_boundaries_are_repaired_by_short_rereads(
    spark, tmp_path, monkeypatch, either_size
):
    rng = random.Random(5)
    split_sizes_by_pass = []
    original_staged = RecordParser.staged
    false_boundaries = [
        "<!-- <film/><film/> -->",
        "<box><film/><film/></box>",
        "<?skip <film> ?>",
        "<x><![CDATA[<film>]]></x>",
    ]
    false_boundaries.append(f"<!-- {'<film><title>withdrawn</title></film>' * 20} -->")
    films = [
        f"<film><title>{n}</title></film>{rng.choice(false_boundaries) * (n % 4 == 0)}"
        for n in range(1, 601)
    ]

    def staged_spy(parser, splits, parse):
        split_sizes_by_pass.append([row.end - row.start for row in splits.df.collect()])
        return original_staged(parser, splits, parse)

    monkeypatch.setattr(RecordParser, "staged", staged_spy)
    folder = Folder.open(
        spark,
        write_input_files(tmp_path, [f"<films>{''.join(films)}</films>"], "xml"),
        split_bytes=200,
    )
    assert_rows(
        parse_xml_records(folder, "film", "title int").drop("path"),
        [(None, n, n) for n in range(1, 601)],
    )
    initial_sizes, reread_sizes = split_sizes_by_pass
    assert len(reread_sizes) > 20 and max(reread_sizes) < sum(initial_sizes) / 10


def test_xml_streaming_memory_does_not_grow_with_file_size():
    def measure_peak_memory(num_chunks):
        tracemalloc.start()
        chunks = [
            b"<films>",
            *[b"<film><title>x</title></film>" * 500] * num_chunks,
            b"</films>",
        ]
        assert sum(1 for _ in stream_children(chunks)) == 500 * num_chunks
        try:
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(200) < 1.5 * measure_peak_memory(4)


def test_json_xml_and_jsonl_dumps_agree_on_nested_values_and_nulls(spark, tmp_path):
    records = [
        {"id": 1, "tags": [{"name": " a "}, None, {}]},
        {"id": 2, "tags": []},
        {},
        {"tags": [{"name": ""}]},
    ]
    xml_document = """<all xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">
        <r><id>1</id><tags><t><name> a </name></t><t xsi:nil="true"/><t/></tags></r>
        <r><id>2</id><tags/></r> <r><tags xsi:nil="true"/></r> <r><tags><t><name/></t></tags></r></all>"""
    files = {
        "a.json": json.dumps(records),
        "a.xml": xml_document,
        "b.xml": re.sub("</all>", "", xml_document),
    }
    for name, text in (
        files
        | {"a.jsonl": "".join(f"{json.dumps(record)}\r" for record in records) + '{"id'}
    ).items():
        (tmp_path / name).write_bytes(text.encode())
    result_df = read_dumps(
        spark,
        str(tmp_path),
        "id int, tags array<struct<name: string>>",
        "r",
        split_bytes=20,
    )
    values = [
        (1, [" a ", None, None], [False, True, False]),
        (2, [], []),
        (None, None, None),
        (None, [""], [False]),
    ]
    expected = [
        (dump_format, record_no, *row)
        for dump_format in ("json", "xml", "lines")
        for record_no, row in enumerate(values, 1)
    ]
    select_exprs = [
        "dump",
        "record_no",
        "id",
        "tags.name",
        "transform(tags, tag -> tag IS NULL)",
    ]
    assert_rows(result_df.where("problem IS NULL").selectExpr(*select_exprs), expected)
    assert_rows(
        result_df.where("problem IS NOT NULL").select("dump", "record_no"),
        [("xml", None), ("lines", 5)],
    )
