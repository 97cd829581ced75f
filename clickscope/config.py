"""Site constants that the jobs take as parameters, with their usual values."""

# Origin of the shop; search pages live under ``{SITE_ORIGIN}/s/``.
SITE_ORIGIN = "http://shop.example"

# The site's local time is a fixed offset from UTC (no daylight saving).
LOCAL_OFFSET_HOURS = 7

# Characters that end a search term: , ^ * / + - & = < > % ( ) { } ; .
TERM_DELIMITERS = ",^*/+-&=<>%(){};."

# Suffix of a product-click URL: ``{origin}/{slug}/{product id}/direct.htm``.
CLICK_SUFFIX = "/direct.htm"

# A new visit starts after this many minutes without events.
VISIT_GAP_MINUTES = 30
