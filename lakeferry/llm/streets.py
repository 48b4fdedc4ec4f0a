"""Space-separated street address keywords, grouped by their position in the address."""

# English, as in "12 Mill Road".
AFTER_NAME = "Avenue Ave Boulevard Blvd Lane Road Rd Street St"
# French, as in "12 rue du Moulin".
AFTER_NUMBER = "allée avenue boulevard chemin impasse rue"
# Spanish, as in "Calle del Molino 12".
BEFORE_NAME = "Avenida Calle Paseo"
# German, as in "Mühlenstraße 12".
ENDING_NAME = "allee gasse strasse straße"
# Particles that may appear between the keyword and the street name.
PARTICLES = "de del des du la las los"
