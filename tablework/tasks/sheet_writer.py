"""Write .xlsx files from rows of cell XML rendered by Spark."""

import re
from collections.abc import Iterable, Iterator
from io import BufferedWriter
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext

from tablework.tasks.files import OutputFolder, iter_rows

# Placeholder for the row number in cell references. It cannot occur in XML-escaped text.
ROW_NUMBER_PLACEHOLDER = "&row;"
# Indices into the cell formats (`cellXfs`) of `xl/styles.xml` below.
TIME_STYLE, DATE_STYLE = 1, 2

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# The static parts of a single-sheet Office Open XML workbook.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="2">'
        '<numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/><numFmt numFmtId="165" formatCode="yyyy-mm-dd"/>'
        '</numFmts><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
        '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3">'
        '<xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/>'
        "</cellXfs></styleSheet>"
    ),
}
# Characters that are illegal in XML. Office Open XML escapes them as _xHHHH_.
_ILLEGAL_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
# Close a sheet early once it exceeds this size, since a non-ZIP64 entry is limited to 2 GiB.
_MAX_SHEET_BYTES = 1 << 30


def _row(row_number: int, cells_xml: str) -> bytes:
    cells_xml = _ILLEGAL_XML_CHARS.sub(
        lambda match: f"_x{ord(match[0]):04X}_", cells_xml
    )
    return f'<row r="{row_number}">{cells_xml.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))}</row>'.encode()


def write_workbook(stream: BinaryIO, header: str, rows: Iterable[str]) -> int:
    """Write `rows` to one workbook, stopping at the sheet size limit, and return the number written."""
    row_count = bytes_written = 0
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for part_name, part_xml in _FIXED_PARTS.items():
            archive.writestr(part_name, _XML_DECLARATION + part_xml)
        with BufferedWriter(
            archive.open("xl/worksheets/sheet1.xml", "w"), 1 << 16
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
                + _row(1, header)
            )
            for row_count, cells_xml in enumerate(rows, 1):
                bytes_written += sheet.write(_row(row_count + 1, cells_xml))
                if bytes_written > _MAX_SHEET_BYTES:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return row_count


def write_sheets(
    url: str, header: str, row_limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write (book, cells) rows, which must be sorted by book, and yield (book, row_count) per workbook.

    File names are deterministic per partition, so a retried task overwrites its own files. A row
    without cells forces a workbook to be created, even if it contains only the header.
    """
    folder = OutputFolder(url)
    partition_id = TaskContext.get().partitionId()
    for workbook_name, group in groupby(iter_rows(batches), itemgetter(0)):
        remaining_rows = map(itemgetter(1), group)
        for file_index, first_row in enumerate(remaining_rows):
            with folder.create(
                f"{workbook_name}-{partition_id:05d}-{file_index:05d}.xlsx"
            ) as stream:
                row_count = write_workbook(
                    stream,
                    header,
                    islice(filter(None, chain([first_row], remaining_rows)), row_limit),
                )
            yield pa.record_batch({"book": [workbook_name], "row_count": [row_count]})
