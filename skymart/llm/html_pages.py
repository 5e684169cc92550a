"""Labelled pages from which main-text extraction is learnt. All are made up for this purpose.

``keep`` on an element marks the article's text, ``drop`` inside it what does not belong;
the nearest mark of a block counts. ``S``, ``M`` and ``L`` stand for short, medium and long text.
"""

TEXTS = {
    "S": ("Read on.", "Of the sea.", "Summer 2024", "All rights reserved", "Next", "Über uns", "The end."),
    "M": ("The harbour was quiet when the first boats came in.", "Subscribe to get the latest offers, every week.", "Los barcos llegaron al puerto por la mañana.", "Anna wrote on Monday: I liked this a lot, thank you!"),
    "L": (
        "The harbour was quiet when the first boats came in, and nobody on the quay expected the news they carried. By noon the market had closed, people stood in small groups, and the mayor had asked for a ship to be sent north.",
        "Wir verwenden Daten, um Inhalte zu verbessern und Anzeigen auszuwählen. Durch die weitere Nutzung dieser Seite stimmen Sie dem zu; mehr darüber, auch wie Sie widersprechen, steht in den Hinweisen zum Datenschutz.",
    ),
}

PAGES = (
    """<body><nav><ul><li><a>S</a><li><a>S</a><li><a>M</a></ul></nav><div class="ad">M</div>
    <article keep><h1>M</h1><p>L<p>M<p>S<p>L</article><footer>S · M</footer>""",
    """<body><header><h1><a>S</a></h1><p>M</header><main keep><article><h1>M</h1><p>S<p>L<p>L<div class="related links" drop><h3>S</h3><ul><li><a>M</a><li><a>M</a></ul></div>
    <p>M</article></main><section class="comments" id="comments"><h2>S</h2><p>M<p>L<form><label>S</label><button>S</button></form></section><footer><p>L<p>S</footer>""",
    """<body><div id="menu" class="menu top"><a>S</a> <a>S</a></div><div class="cookie notice"><p>L<button>S</button></div>
    <div class="content" keep><h1>M</h1><div class="text"><p>L<p>S<p>M<blockquote>M</blockquote><ul><li>M<li>S<li>M</ul><p>L</div></div>
    <div class="sidebar"><h3>S</h3><p>M<ul><li><a>M</a><li><a>M</a></ul></div><div class="footer">M</div>""",
    """<body><header><nav><a>S</a><a>S</a></nav></header><article keep><h1>S</h1><p>M<p>L<aside class="newsletter" drop><p>M<form><p>S</form></aside><p>L<h2>S</h2><p>M<p>S
    <div class="share social" drop><a>S</a><a>S</a></div></article><aside><h3>S</h3><p>L<p>M</aside><footer>L</footer>""",
    """<body><div class="banner advert sponsored">L</div><div class="breadcrumb"><a>S</a> / <a>S</a></div><article class="post entry" keep><h1>M</h1><p>S<p>S<p>M
    <div class="ad promo" drop><p>M</div><p>L<table><tr><td>S<td>S<tr><td>M<td>S</table><p>M</article><div class="comments"><div class="comment"><p>L</div><div class="comment reply"><p>S</div></div>
    <footer>S</footer>""",
    """<body><header>M</header><nav>M</nav><main keep><h1>M</h1><p>L<p>M<p>L<p>S<p>M<p>L<section class="comments" drop><p>L<p>M</section></main><aside class="sidebar">M</aside><footer>M<p>M</footer>""",
    """<body><div role="navigation" class="nav navbar">S</div><div class="alert notice warning">M</div><div id="article" class="article body" keep><h2>M</h2><p>M<p>L<pre>M</pre><p>S<figure>S</figure><p>L</div>
    <div class="widget sidebar">L</div><div id="footer">S · M</div>""",
    """<body><nav><a>M</a></nav><div class="ad">L</div><article keep><h1>S</h1><p>S</article><footer>M</footer>""",
    """<body><div class="popup modal subscribe">M</div><div class="advertisement ads">M</div><article keep><h1>M</h1><p>S<p>M<p>L<p>L<p>L<p>S</article><div class="related"><p>M<p>M</div><div class="disqus comments">M<p>L</div>""",
    """<body><nav>S</nav><article keep><header><h1>M</h1></header><section class="intro"><p>L<p>S</section><section><h2>S</h2><div><p>M<p>L</div></section><section><div>M</div><p>S</section></article><footer>M</footer>""",
    """<body><section class="menu">S</section><section><div class="page"><div class="main content" keep><section><h2>M</h2><p>S<p>L</section><div><p>L<p>M<p>S</div></div></div></section><section class="footer">L</section>""",
    """<body><p keep>L<p keep>M<p keep>L<form><p>M<select><option>S<option>S</select></form><footer>S</footer>""",
)
