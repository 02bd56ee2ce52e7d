"""Build minimal in-memory XLSX workbooks for tests."""

import io
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets, inline=False, properties=""):
    """Return XLSX bytes built from a mapping of sheet names to lists of rows.

    Cells with a ``None`` value are omitted. Worksheet files in the archive are numbered in reverse sheet order.
    """
    shared_strings, buffer = [], io.BytesIO()

    def build_cell_xml(cell_ref, value):
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number, values):
        cells = [
            build_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGHIJ", values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        sheets_xml = ""
        relationships_xml = f'<Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        for sheet_id, (sheet_name, rows) in zip(
            range(len(sheets), 0, -1), sheets.items()
        ):
            sheets_xml += f'<sheet name={quoteattr(sheet_name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            target = f"worksheets/sheet{sheet_id}.xml"
            relationships_xml += f'<Relationship Id="r{sheet_id}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
            rows_xml = "".join(
                build_row_xml(*numbered_row)
                for numbered_row in enumerate(rows, start=1)
            )
            archive.writestr(
                f"xl/{target}",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        workbook_body = f"{properties}<sheets>{sheets_xml}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_body}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()
