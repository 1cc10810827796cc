"""Geodetic datums whose transformation to WGS84 can be looked up by EPSG code or name."""

from typing import NamedTuple


class Datum(NamedTuple):
    """A geodetic datum. ``names`` holds space-separated aliases, normalized to letters and digits.

    ``to_wgs84`` holds the Helmert parameters: translation in metres, rotation in arc-seconds
    (position vector convention) and scale in parts per million. Omitted parameters are 0.
    """

    names: str
    to_wgs84: tuple[float, ...] = ()


# Published transformations for each datum's whole area of use, keyed by geographic CRS EPSG code.
DATUMS = {
    4200: Datum("pulkovo1995", (24.47, -130.89, -81.56, 0, 0, 0.13, -0.22)),
    4230: Datum("europeandatum1950 european1950", (-87, -98, -121)),
    4258: Datum("europeanterrestrialreferencesystem1989 etrs1989"),
    4267: Datum("northamericandatum1927 northamerican1927", (-8, 160, 176)),
    4269: Datum("northamericandatum1983 northamerican1983"),
    4275: Datum("nouvelletriangulationfrancaise ntf", (-168, -60, 320)),
    4277: Datum(
        "osgb1936 ordnancesurveyofgreatbritain1936",
        (446.448, -125.157, 542.06, 0.15, 0.247, 0.842, -20.489),
    ),
    4284: Datum("pulkovo1942", (28, -130, -95)),
    4301: Datum("tokyo", (-146.414, 507.337, 680.507)),
    4314: Datum(
        "deutscheshauptdreiecksnetz", (598.1, 73.7, 418.2, 0.202, 0.045, -2.455, 6.7)
    ),
    4326: Datum("wgs1984 worldgeodeticsystem1984"),
}
