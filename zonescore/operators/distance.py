"""Declarations around a place, weighted by distance.

Places and points are put on a grid of cubes as wide as the search radius, in
space rather than by latitude and longitude, so cubes are equally large near
the poles and meet at the date line. Points within the radius lie in a place's
cube or in one of the 26 around it, so places and points meet by cube. Points
with equal coordinates are added up first, and rows of one zone share a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.session import staged

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface of a sphere, exact for near points too."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(lat: Column, lon: Column, radius_km: float) -> list[Column]:
    """The cube that holds a point of the sphere, as three whole numbers."""
    across = EARTH_KM * F.cos(F.radians(lat))
    place = [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), EARTH_KM * F.sin(F.radians(lat))]
    return [F.floor(x / radius_km).cast("int") for x in place]


def located_places(market: DataFrame, points: DataFrame) -> DataFrame:
    """Each city and zone of ``market`` at the median of its points, else at that of its city's."""
    middle = lambda by: points.groupBy(*by).agg(F.median("lat").alias("lat"), F.median("lon").alias("lon"))
    zones = middle(["city", "zone"]).withColumnsRenamed({"lat": "zone_lat", "lon": "zone_lon"})
    return (
        market.select("city", "zone")
        .distinct()
        .join(middle(["city"]), "city")
        .join(zones, ["city", "zone"], "left")
        .select("city", "zone", F.coalesce("zone_lat", "lat").alias("lat"), F.coalesce("zone_lon", "lon").alias("lon"))
    )


def nearby_impact(market: DataFrame, declarations: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Every market row's location, the declarations within ``radius_km``, and their mean impact.

    A declaration's weight falls from one at the place to zero at the radius.
    Market rows of cities without any located declaration are left out.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    points = staged(declarations.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))
    market = staged(market.select("city", "zone", "price_psf_current"))
    places = staged(located_places(market, points))
    cube = ["x", "y", "z"]
    held = points.groupBy(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("infra_impact_score").alias("impact")
    )
    held = held.withColumns(dict(zip(cube, _cube(F.col("at_lat"), F.col("at_lon"), radius_km))))
    # Zones without points share their city's place.
    spots = places.select("lat", "lon").distinct().withColumns(dict(zip(cube, _cube(F.col("lat"), F.col("lon"), radius_km))))
    for axis in cube:
        spots = spots.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon"))
    weight = 1 - F.col("km") / radius_km
    around = (
        spots.join(held, cube)
        .withColumn("km", distance)
        .filter(F.col("km") <= radius_km)
        .groupBy("lat", "lon")
        .agg(
            F.sum("n").alias("nearby"),
            F.try_divide(F.sum(F.col("impact") * weight), F.sum(F.col("n") * weight)).alias("nearby_impact"),
        )
    )
    found = places.join(around, ["lat", "lon"], "left").withColumn("nearby", F.coalesce("nearby", F.lit(0)))
    return market.join(found, ["city", "zone"]).select(
        "city", "zone", "price_psf_current", "lat", "lon", F.col("nearby").cast("long"), "nearby_impact"
    )
