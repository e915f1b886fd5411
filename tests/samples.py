"""Two small sample exports with hand-computed expected results. All sales and malformed records are synthetic."""

CORE_HEADER = "transaction_id,date,product,category,price,quantity,client_id"

CLEAN_EXPORT = [
    f"{CORE_HEADER},client_segment,discount_pct,total_amount,city,country",
    "1,2025-01-15 10:00:00,Phone,Electronics,800.00,2,1000,standard,0,1600.00,Paris,France",
    "2,2025-01-15 18:30:00,Book,Education,20.00,3,1000,standard,5,57.00,Paris,France",
    "3,2025-01-31 23:59:59,Jeans,Clothing,60.00,5,81000,premium,10,270.00,Tunis,Tunisia",
    "4,2025-02-01 00:00:00,Laptop,Electronics,1200.00,10,96000,business,20,9600.00,Lyon,France",
    "5,2026-02-10 09:00:00,Phone,Electronics,780.50,1,1001,standard,0,780.50,Rabat,Morocco",
    "6,2026-12-31 23:59:59,Pen Set,Education,5.00,20,96000,business,15,85.00,Lyon,France",
]

MALFORMED_EXPORT = [
    CORE_HEADER,
    "1,2025-01-01 00:00:00,Phone,Electronics,800,1,1000",
    "2,2025-01-01 00:00:00, Phone ,Electronics, 800 , 2 ,1001",
    "",
    "3,2025-01-01 00:00:00,Book,Education,abc,1,1002",
    "4,2025-01-01 00:00:00,Book,Education,20,2.0,1003",
    "5,2025-01-01 00:00:00,Book,Education,20,3",
    "6,not-a-date,Jeans,Clothing,60,-1,",
    "7,2025-01-01 00:00:00,Tea,Food,12,1,1004,extra,extra",
    '8,2025-01-01 00:00:00,"Pen, Set",Education,5,1,1005',
    "9,2025-01-01 00:00:00,Electronics Guide,Education,10,1,1006",
    CORE_HEADER,
    "short,line",
]
