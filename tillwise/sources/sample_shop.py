"""Built-in sample product catalog and client profiles, so that load tests need no input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import seeded_random_int

# Per category: product, base price in euros, popularity.
PRODUCTS = {
    "Electronics": [
        ("Phone", 800, 12),
        ("Laptop", 1200, 10),
        ("Tablet", 500, 7),
        ("Headphones", 150, 8),
        ("Smartwatch", 350, 5),
        ("Camera", 900, 4),
        ("TV", 1500, 3),
        ("Speaker", 200, 6),
    ],
    "Clothing": [
        ("Tshirt", 25, 9),
        ("Jeans", 60, 7),
        ("Shoes", 90, 8),
        ("Jacket", 120, 5),
        ("Dress", 80, 4),
        ("Shorts", 35, 5),
    ],
    "Education": [
        ("Book", 20, 6),
        ("Course", 150, 5),
        ("Notebook", 10, 4),
        ("Pen Set", 5, 3),
    ],
    "Food": [
        ("Coffee", 15, 5),
        ("Tea", 12, 4),
        ("Protein Bar", 3, 3),
        ("Vitamins", 30, 3),
    ],
    "Sport": [
        ("Running Shoes", 110, 4),
        ("Yoga Mat", 45, 3),
        ("Dumbbells", 80, 3),
        ("Bicycle", 600, 2),
    ],
}

# Per country: city, relative number of clients.
CITIES = {
    "France": [("Paris", 15), ("Lyon", 8), ("Marseille", 7)],
    "Tunisia": [("Tunis", 12), ("Sfax", 6), ("Sousse", 5)],
    "Morocco": [("Casablanca", 8), ("Rabat", 4)],
    "Algeria": [("Alger", 5)],
    "Canada": [("Montreal", 4)],
    "Belgium": [("Bruxelles", 3)],
    "Switzerland": [("Geneve", 3)],
}

# Client ID range for each segment.
CLIENT_IDS = {
    "standard": range(1_000, 81_000),
    "premium": range(81_000, 96_000),
    "business": range(96_000, 101_000),
}


def build_sample_catalog(spark: SparkSession) -> DataFrame:
    product_structs = (
        F.struct(
            F.lit(product), F.lit(category), F.lit(float(price)), F.lit(popularity)
        )
        for category, products in PRODUCTS.items()
        for product, price, popularity in products
    )
    return (
        spark.range(1)
        .select(F.inline(F.array(*product_structs)))
        .toDF("product", "category", "base_price", "popularity")
    )


def build_sample_profiles(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate 100,000 client profiles, assigning segments by ID range and cities by weighted sampling."""
    client_id = F.col("client_id")
    id_ranges = CLIENT_IDS.values()
    segment_cases = (
        F.when(client_id.between(id_range[0], id_range[-1]), segment)
        for segment, id_range in CLIENT_IDS.items()
    )
    weighted_cities = F.concat(
        *(
            F.array_repeat(
                F.struct(F.lit(city).alias("city"), F.lit(country).alias("country")),
                weight,
            )
            for country, cities in CITIES.items()
            for city, weight in cities
        )
    )
    return (
        spark.range(
            min(id_range.start for id_range in id_ranges),
            max(id_range.stop for id_range in id_ranges),
        )
        .toDF("client_id")
        .withColumn(
            "home",
            F.get(
                weighted_cities,
                seeded_random_int(
                    F.size(weighted_cities), client_id, seed, "home"
                ).cast("int"),
            ),
        )
        .select(
            client_id,
            F.coalesce(*segment_cases).alias("client_segment"),
            "home.city",
            "home.country",
        )
    )
