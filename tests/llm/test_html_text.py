import pytest

from ledger_audit.llm.html_text import build_tree, render

PAGES = [
    ("<p>One<p>Two <b>bold</b>text<div>Three</div>", "One\n\nTwo boldtext\n\nThree"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>", "Name       n\nlong name  1\nx          22"),
    ("<head><title>t</title><style>p{}</style></head><script>if (a<b) '</p>'</script>seen<!-- no --> &amp; &lt;b&gt;", "seen & <b>"),
    ("a<span hidden>b</span><i style='display: none'>c</i><input type=hidden value=d> e", "a e"),
    ("<pre>  x\n    y</pre>z<br>w", "  x\n    y\n\nz\nw"),
    ("<table><tr><td><p>One</p><p>Two</p><td><ul><li>a<li>b</ul>c<br>d<tr><td>e<td><pre>x\n  y</pre></table>",
     "One  - a\n     - b\nTwo\n     c\n     d\ne    x\n       y"),
    ("<table><tr><td>a<td><table><tr><td>long<td>1<tr><td>x<td>2</table></table>", "a  long  1\n   x     2"),
    ("so <math><mfrac><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow><mn>2</mn></mfrac><annotation>tex</annotation></math> is", "so (a+1)/2 is"),
    ("<math><msqrt><mi>x</mi></msqrt><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></math>", "√x=y^2"),
    ("<math><mtable><mtr><mtd>1</mtd><mtd>0</mtd></mtr><mtr><mtd>0</mtd><mtd>1</mtd></mtr></mtable></math>", "1 0\n0 1"),
    ("<p>a<svg><title>t</title><defs/><path d='M0'/><text x='1'>North</text><text>So<tspan>uth</tspan></text></svg>b", "a\nNorth\nSouth\nb"),
    ("", ""), ("<", "<"), ("a < b", "a < b"), ("</div>x</p><b", "x<b"), ("<div>" * 30_000 + "deep", "deep"),
    ("<td>cell without a table", "cell without a table"), ("<!-- open", ""), ("<script>open", ""),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_text(page, text):
    assert render(build_tree(page)) == text
