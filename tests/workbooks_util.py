"""Small .xlsx archives built in memory for tests."""

import io
import zipfile

CT = '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(sheets: dict[str, str], shared: list[str] | None = None, rich_first: bool = False) -> bytes:
    """A minimal workbook; `sheets` maps tab name to its <sheetData> body."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="ws" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        if shared is not None:
            items = []
            for i, s in enumerate(shared):
                if rich_first and i == 0:
                    half = len(s) // 2
                    items.append(f"<si><r><t>{s[:half]}</t></r><r><t>{s[half:]}</t></r></si>")
                else:
                    items.append(f"<si><t>{s}</t></si>")
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{"".join(items)}</sst>')
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()




def quarter_sheet(headers: list[str], rows: list[tuple[str, list]]) -> str:
    """<sheetData> of a Quarter tab: preamble rows 1-4, header row 5, body from row 6."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s
    out = ['<row r="%d"><c r="A%d" t="inlineStr"><is><t>Preamble %d</t></is></c></row>' % (r, r, r) for r in range(1, 5)]
    cells = ['<c r="A5" t="inlineStr"><is><t>Column1</t></is></c>']
    for i, h in enumerate(headers, start=1):
        cells.append(f'<c r="{col(i)}5" t="inlineStr"><is><t>{h}</t></is></c>')
    out.append('<row r="5">' + "".join(cells) + "</row>")
    for n, (label, values) in enumerate(rows, start=6):
        cells = [f'<c r="A{n}" t="inlineStr"><is><t>{label}</t></is></c>']
        for i, v in enumerate(values, start=1):
            if v is not None:
                cells.append(f'<c r="{col(i)}{n}"><v>{v}</v></c>')
        out.append(f'<row r="{n}">' + "".join(cells) + "</row>")
    return "".join(out)
