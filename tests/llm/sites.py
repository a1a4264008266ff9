"""Synthetic full-page templates modelled on the markup of publishing systems and CSS frameworks.

See ``articles`` for the template syntax.
"""

from tests.llm.articles import LINK_LIST_HTML, COMMENT_THREAD_HTML, render_sections

PARAGRAPHS_HTML = "<p>{}</p><p>{}</p>"
HEADER_HTML = f'<header class="site-header"><a href="/">[A site]</a><nav>{LINK_LIST_HTML}</nav></header>'
FOOTER_HTML = f'<footer class="site-footer"><p>[All rights reserved.]</p>{LINK_LIST_HTML}</footer>'
TABLE_ROWS_HTML = '<tr class="odd"><td>Oak</td><td>40 m</td></tr><tr class="even"><td>Elm<td>35 m</tr>'
POST_HTML = f"<h1>A post</h1>{PARAGRAPHS_HTML * 2}"
TEASER_HTML = '<article><h3><a href="/x">[Another story]</a></h3><p>[{}]</p></article>'

PAGE_LAYOUTS = {
    "semantic": f"{HEADER_HTML}<main><article>|</article></main>{FOOTER_HTML}",
    "named": (
        f'<div id="header">{LINK_LIST_HTML}</div><div id="content"><div class="post">|</div></div>'
        f'<div id="sidebar">{LINK_LIST_HTML}</div><div id="footer">[Legal]</div>'
    ),
    "utility": (
        f'<div class="flex h-16">{LINK_LIST_HTML}</div><div class="mx-auto max-w-3xl">|</div>'
        f'<div class="mt-8 border-t">{LINK_LIST_HTML}</div>'
    ),
}

# Article content whose markup resembles boilerplate.
CONTENT_FRAGMENTS = {
    "a header row": f"<table><thead><tr class=header><th>Tree<th>Height</tr></thead>{TABLE_ROWS_HTML}</table>",
    "header cells": f"<table><tr><th class=table-header>Tree<th class=header>Height{TABLE_ROWS_HTML}</table>",
    "a row of totals": f'<table>{TABLE_ROWS_HTML}<tfoot class="table-footer"><tr><td>All<td>75 m</table>',
    "a column of comments": f"<table>{'<tr><td>Oak<td class=comment>Grows slowly' * 4}</table>",
    "a quotation and its source": "<blockquote><p>{}</p><footer>An old book</footer></blockquote>",
    "a card": (
        '<div class="card"><div class="card-header">Key facts</div>'
        '<div class="card-body"><p>{}</p></div></div>'
    ),
    "an accordion": (
        '<div class="accordion-item"><h2 class="accordion-header">Why?</h2>'
        '<div class="accordion-body">{}</div></div>' * 3
    ),
    "a warning": '<div class="admonition warning"><p class="admonition-title">Warning<p>{}</div>',
    "footnotes": '<section class="footnotes"><hr><ol><li id="fn1"><p>{}</p></li></ol></section>',
    "code in lines": (
        '<pre><div class="line">x = 1</div><div class="line comment">// the start</div></pre>'
    ),
    "a poem": "<div class=stanza>"
    + "<div class=line>Over the hill and away</div>" * 8
    + "</div>",
    "a glossary": "<dl>" + "<dt>A term</dt><dd>{}</dd>" * 5 + "</dl>",
    "a figure": '<figure class="block-image"><img src=/a><figcaption>A map</figcaption></figure>',
    "a nested list": "<ul><li>Trees<ul><li>Oak<li>Elm</ul><li>Herbs<ul><li>Mint</ul></ul>",
    "a folded part": '<h2>History</h2><div hidden="until-found"><p>{}</p></div>',
    "utility classes": '<p class="text-gray-700 leading-7">{}<h2 class="text-2xl">More</h2><p>{}',
}

# Boilerplate that sites embed inside an article.
BOILERPLATE_FRAGMENTS = {
    "share buttons": (
        f'<div class="sharedaddy sd-sharing-enabled"><h3>[Share this:]</h3>{LINK_LIST_HTML}</div>'
    ),
    "a table of contents": f'<div id="toc" class="toc"><h2>[Contents]</h2>{LINK_LIST_HTML}</div>',
    "a newsletter box": (
        '<div class="inline-newsletter"><h3>[Stay in touch]</h3><p>[{}]</p>'
        "<form><input><button>[Join]</button></form></div>"
    ),
    "a joined-up advert name": "<div class=adslot><span>[Advertisement]</span><p>[Buy now]</div>",
    "an advert by its data": '<div data-ad-slot="12"><p>[Buy one now and get one free.]</p></div>',
    "an advert by its component": '<div data-testid="ad-unit" class="css-1x"><p>[Buy now]</div>',
    "an advert element": "<amp-ad><div>[Buy one now and get one free.]</div></amp-ad>",
    "a side note": "<aside><h3>[Read also]</h3><p>[{}]</p></aside>",
    "words for screen readers": '<p class="sr-only">[End of the gallery]</p>',
    "a closed dialog": '<div role="dialog"><h2>[Before you go]</h2><p>[{}]</p></div>',
    "a joined-up thread name": '<ol class="commentlist">'
    + "<li><p>[{}]</p></li>" * 3
    + "</ol>",
}

TEMPLATES = {
    **{
        f"{fragment_name} {placement} a {layout_name} page": layout.replace(
            "|", f"<h1>A headline</h1>{PARAGRAPHS_HTML}{body}"
        )
        for fragment_name, fragment in (
            CONTENT_FRAGMENTS | BOILERPLATE_FRAGMENTS
        ).items()
        for placement, body in {
            "within": fragment + PARAGRAPHS_HTML,
            "ending": fragment,
        }.items()
        for layout_name, layout in PAGE_LAYOUTS.items()
    },
    "a blog with teasers": (
        f"{HEADER_HTML}<main><article><h1>A post</h1>{PARAGRAPHS_HTML}</article>"
        f"<section><h2>[More stories]</h2>{TEASER_HTML * 4}</section></main>{FOOTER_HTML}"
    ),
    "a post in a widget": (
        f'<div class=header-outer>{LINK_LIST_HTML}</div><div class="main section"><div class="widget Blog">'
        f'<div class="post hentry"><h3 class="post-title entry-title">A post</h3>'
        f'<div class="post-body entry-content">{PARAGRAPHS_HTML * 2}</div>'
        '<div class="post-footer">[Posted at noon]</div></div>'
        f'<div class="comments">{COMMENT_THREAD_HTML}</div></div></div>'
        f'<div class="sidebar section"><div class="widget"><h2>[Archive]</h2>{LINK_LIST_HTML}</div></div>'
    ),
    "a page builder": (
        f'{HEADER_HTML}<div class="builder">'
        '<div class="builder-widget builder-widget-heading"><h1>A page</h1></div>'
        + f"<div class=builder-widget><div class=builder-widget-container>{PARAGRAPHS_HTML}</div></div>"
        * 3
        + f"</div>{FOOTER_HTML}"
    ),
    "a wrapper named after its sidebar": (
        f'{HEADER_HTML}<div class="content-sidebar-wrap"><main><article><h2>A post</h2>{PARAGRAPHS_HTML}</article>'
        f"</main><aside>{LINK_LIST_HTML}</aside></div>{FOOTER_HTML}"
    ),
    "a headline above the columns": (
        f'{HEADER_HTML}<div class="hero"><h1>A headline</h1></div><div class="layout-right-sidebar">'
        f"<article>{PARAGRAPHS_HTML * 2}</article><aside>{LINK_LIST_HTML}</aside></div>{FOOTER_HTML}"
    ),
    "custom elements": (
        f"<app-header><p>[{{}}]</p>{LINK_LIST_HTML}</app-header><app-article><h1>A headline</h1>{PARAGRAPHS_HTML}"
        "</app-article><app-comments><p>[{}]</p><p>[{}]</p></app-comments>"
        "<app-footer><p>[{}]</p></app-footer>"
    ),
    "landmark roles": (
        f'<div role="banner"><h1>[A site]</h1><p>[{{}}]</p></div><div role="main">'
        f'<h1>A headline</h1>{PARAGRAPHS_HTML}</div><div role="complementary"><p>[{{}}]</p></div>'
        '<div role="contentinfo"><p>[{}]</p></div>'
    ),
    "headings with permalinks": (
        f"{HEADER_HTML}<main><h1>A guide</h1>"
        + '<h2>A part<a class="headerlink" href="#a-part">[¶]</a></h2><p>{}</p>' * 3
        + f"</main>{FOOTER_HTML}"
    ),
    "a skip link": (
        f'<a class="skip-link screen-reader-text" href="#a">[Skip to content]</a>{HEADER_HTML}'
        f"<article><h1>A headline</h1>{PARAGRAPHS_HTML}</article>"
    ),
    "loose text in a layout table": (
        f"<table><tr><td>{LINK_LIST_HTML}</td><td><h1>A headline</h1>{{}} {{}}</td></table>"
    ),
    "a recipe": (
        f'{HEADER_HTML}<div class="recipe"><h1>A cake</h1><p>{{}}</p>'
        + render_sections(
            f"<div class=recipe-@><h2>#</h2><ul>{'<li>2 eggs' * 6}</ul></div>",
            ["a", "b"],
        )
        + f'</div><div class="reviews" id="comments">{COMMENT_THREAD_HTML}</div>{FOOTER_HTML}'
    ),
    "a short note among long furniture": (
        f'{HEADER_HTML}<div class="cookie-banner"><p>[{{}}]</p></div><article><h1>A note</h1>'
        "<p>Closed today.</p></article><aside><p>[{}]<p>[{}]</aside><footer><p>[{}]</p></footer>"
    ),
    **{
        f"an article of the class {css_class}": (
            f'{HEADER_HTML}<article class="{css_class}">{POST_HTML}</article><div id=comments>{COMMENT_THREAD_HTML}</div>{FOOTER_HTML}'
        )
        for css_class in (
            "post comments-open",
            "content tone-comment",
            "newsletter-post post",
        )
    },
    "a body that allows adverts": (
        f'{HEADER_HTML}<article><h1>A post</h1><div class="article-body ads-enabled">{PARAGRAPHS_HTML * 2}</div>'
        f"</article>{FOOTER_HTML}"
    ),
    "a page with its menu open": (
        f'<div class="page nav-open"><nav>{LINK_LIST_HTML}</nav><div><h2>A post</h2>{PARAGRAPHS_HTML * 2}</div></div>'
    ),
    "a wrapper below the headline": (
        f'{HEADER_HTML}<h1>A post</h1><div class="sidebar-layout"><div>{PARAGRAPHS_HTML * 2}</div>'
        f'<div class="sidebar">{LINK_LIST_HTML}</div></div>{FOOTER_HTML}'
    ),
    "a page about cookies": f'{HEADER_HTML}<div id="cookie-policy">{POST_HTML}</div>{FOOTER_HTML}',
    "a header that is never closed": f"<header><nav>{LINK_LIST_HTML}</nav><main>{POST_HTML}</main>{FOOTER_HTML}",
    "a menu that is never closed": f"<div class=menu>{LINK_LIST_HTML}<div class=content>{POST_HTML}</div>",
    "an anchor that is never closed": f'{HEADER_HTML}<a name="top">{POST_HTML}{FOOTER_HTML}',
    "self-closed anchors": (
        f"{HEADER_HTML}<div><h1><a id='t'/>A post</h1>"
        + '<p><a id="s"/>{}</p>' * 4
        + f"</div>{FOOTER_HTML}"
    ),
    "a self-closed script": f'<title/><script src="a.js"/>{HEADER_HTML}<article>{POST_HTML}</article>{FOOTER_HTML}',
    "nothing but a notice": f'{HEADER_HTML}<div class="cookie-notice"><p>[{{}}]</p></div>{FOOTER_HTML}',
    **{
        f"{post_name} and a long text in a {css_class}": (
            f'{HEADER_HTML}{post}<div class="{css_class}"><div class="content">{"<p>[{}]</p>" * 12}</div></div>'
        )
        for post_name, post in {
            "a post": "<div><h1>A post</h1><p>{}</p></div>",
            "no post": "",
        }.items()
        for css_class in ("sidebar", "cookie-modal", "footer")
    },
    "nothing but a sidebar": (
        f'{HEADER_HTML}<div class="sidebar"><div class="widget"><p>[{{}}]</p></div>{LINK_LIST_HTML}</div>{FOOTER_HTML}'
    ),
}
