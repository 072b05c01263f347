"""Synthetic HTML pages and JSON responses in the formats that the ingestion jobs parse."""

import json
import re

# (label, buy, sell) for the ten body rows of the first layout; "*" marks a bold group row.
POSITIONS = [
    ("*Financeiras", "1.235", "2.015"),
    ("Bancos", "1.200", "2.000"),
    ("Corretoras &amp; afins", "30", "0"),
    ("Outras", "5", "15"),
    ("*Institucional", "10.000", "4.500"),
    ("Fundos", "10.000", "4.500"),
    ("*Estrangeiros", "1.000.000", "1.004.000"),
    ("Regime comum", "1.000.000", "1.004.000"),
    ("*Empresas", "400", "900"),
    ("*Pessoas", "65", "285"),
]


def nest_at_path(path: str, inner: str) -> str:
    """Nest `inner` at the XPath `path`, adding empty siblings to satisfy positional indexes."""
    for tag, position in reversed(re.findall(r"([\w-]+)(?:\[(\d+)\])?", path)):
        inner = (
            f"<{tag}></{tag}>" * (int(position or 1) - 1) + f"<{tag}>{inner}</{tag}>"
        )
    return inner


def market(
    rows=POSITIONS, caption="MERCADO FUTURO DE DÓLAR", total=("1.011.700",) * 2
) -> str:
    def render_row(label: str, buy: str, sell: str) -> str:
        label = (
            f"<strong>{label[1:]}</strong> (1)"
            if label.startswith("*")
            else f"&nbsp;{label}"
        )
        return f"<tr><td>{label}<td>{buy}<td>0,0<td>{sell}<td>0,0"

    header = (
        f"<caption>\n {caption}</caption><thead><tr><th><th>Compra<th>Venda</thead>"
    )
    footer = f"<tfoot>{render_row('Total', *total)}" if total else ""
    return f"<table>{header}{''.join(render_row(*cells) for cells in rows)}{footer}</table>"


def exchange_page(*markets: str, day: str = "04/09/2023") -> str:
    note = nest_at_path("div/div/form/div/div[3]/p", f"Atualizado em: {day}")
    return f'<div id="divContainerIframeBmf">{note}{nest_at_path("div/div", "".join(markets))}</div>'


def target_page(*rows: str, block: int = 7) -> str:
    """Build a page with one table, where each row is given as '|'-delimited cells."""
    table = "".join("<tr><td>" + row.replace("|", "<td>") for row in rows)
    return nest_at_path(
        f"app-root/app-root/div/div/main/dynamic-comp/div/div[{block}]/div/div/table",
        table,
    )


def forecast_page(
    *topics: tuple, years=("2023", "2024"), day: str = "25/05/2023"
) -> str:
    grid = "".join(
        f'<div class="col-xs-8 linha-simples-titulo"> {topic} </div>'
        + "".join(
            f'<div class="col-xs-1 linha-simples-dado">{value}</div>'
            for value in values
        )
        for topic, *values in [("&nbsp;", *years), *topics]
    )
    note = '<ul class="projecoes-ul-linha"><li>{}</li></ul>'
    return grid + note.format(" ") + note.format(f"Última atualização: {day}")


def reservoir_response(
    day: str = "2023-09-04T23:30:00-03:00", **overrides: tuple
) -> str:
    """Build 20 JSON records. `at7=("Sul", 1)` overrides the subsystem and level at index 7."""
    defaults = {
        "at19": ("Sudeste / Centro-Oeste", 71.256),
        "at7": ("Sul", 88.125),
        "at3": ("Nordeste", "70"),
        "at1": ("Norte", 2.675),
    }
    levels = [
        (defaults | overrides).get(f"at{index}", ("Outro", 0)) for index in range(20)
    ]
    return json.dumps(
        [{"Data": day, "Subsistema": s, "SubsistemaValorUtil": v} for s, v in levels]
    )


def chart_response(*readings: tuple) -> str:
    return json.dumps(
        {"attr": [{"timestamp": ts, "actual": value} for ts, value in readings]}
    )


def minutes_page(link: str, wrappers: str = "div/div") -> str:
    path = f"div/div/div/div/div/div[2]/download/{wrappers}"
    return f'<div id="publicacao">{nest_at_path(path, f"<a href={link!r}>Baixar</a>")}</div>'


def fuel_page(image: str, heading: str) -> str:
    card = f"<img src={image!r}><div><h5>{heading}</h5></div>"
    return f'<div id="page">{nest_at_path("article/div/div/div/div/div/div/a", card)}</div>'


def anchors(classes: str, *links: str) -> str:
    return "".join(f"<a class={classes!r} href={link!r}>Baixar</a>" for link in links)
