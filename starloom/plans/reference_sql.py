"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The views are the six raw extracts under their own names; ``CURRENT_DATE`` is
the run date.  Each constant is the complete statement for one query: the
shared common table expressions that rebuild silver and gold, then the
query's own SELECT.  Tests run them with DuckDB and compare with the Spark
results.  Approximate queries, load audits with elapsed seconds and tables
stamped with a load time have no statement here.
"""

from __future__ import annotations

from starloom.sources.schemas import BRONZE_SCHEMAS

# Silver and gold rebuilt as common table expressions.
WAREHOUSE_CTES = """
WITH
cust_dated AS (
  SELECT *, CASE WHEN regexp_full_match(trim(cst_create_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(cst_create_date), '%Y-%m-%d')::DATE END AS cdate
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
s_cust AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cdate AS cst_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cdate DESC NULLS LAST,
          cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
          cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn FROM cust_dated) t
  WHERE rn = 1),
prd_ranged AS (
  SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
    lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS next_start
  FROM crm_prd_info),
s_prd AS (
  SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id, substr(raw_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    prd_start_dt::DATE AS prd_start_dt,
    (next_start::DATE - 1) AS prd_end_dt
  FROM prd_ranged),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
    (CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales::BIGINT != sls_quantity::BIGINT * abs(sls_price::BIGINT)
          THEN sls_quantity::BIGINT * abs(sls_price::BIGINT) ELSE sls_sales END)::INTEGER AS sls_sales,
    sls_quantity,
    (CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales::BIGINT // nullif(sls_quantity::BIGINT, 0)
          ELSE sls_price END)::INTEGER AS sls_price
  FROM crm_sales_details),
s_demo AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= CURRENT_DATE THEN bdate END AS bdate,
    CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
      ELSE 'n/a' END AS gen
  FROM erp_cust_az12),
s_loc AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
      WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
      WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
      ELSE trim(cntry) END AS cntry
  FROM erp_loc_a101),
s_cat AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2),
cust_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
    d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM s_cust c LEFT JOIN s_demo d ON c.cst_key = d.cid LEFT JOIN s_loc l ON c.cst_key = l.cid),
dim_customers AS (
  SELECT (row_number() OVER (ORDER BY customer_id NULLS FIRST, birthdate NULLS FIRST, country NULLS FIRST,
      gender NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
      marital_status NULLS FIRST, create_date NULLS FIRST))::BIGINT AS customer_key, *
  FROM cust_rows),
prd_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM s_prd p LEFT JOIN s_cat g ON p.cat_id = g.id WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT (row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
      category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, product_name NULLS FIRST,
      category_id NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST))::BIGINT AS product_key, *
  FROM prd_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
rc_totals AS (
  SELECT customer_key, count(order_number) AS total_orders, sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity_purchased, count(DISTINCT product_key) AS total_products,
    min(order_date) AS first_order, max(order_date) AS last_order_date
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key),
rc_rows AS (
  SELECT t.*, c.customer_number, c.first_name, c.last_name,
    (year(CURRENT_DATE) - year(c.birthdate))::INTEGER AS customer_age,
    (12 * (year(t.last_order_date) - year(t.first_order)) + month(t.last_order_date) - month(t.first_order))::INTEGER AS lifespan
  FROM rc_totals t LEFT JOIN dim_customers c ON t.customer_key = c.customer_key),
report_customers AS (
  SELECT customer_key, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    customer_age,
    CASE WHEN customer_age < 20 THEN 'Under 20' WHEN customer_age <= 29 THEN '20-29' WHEN customer_age <= 39 THEN '30-39'
      WHEN customer_age <= 49 THEN '40-49' ELSE 'Above 50' END AS age_group,
    CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales < 5000 THEN 'Regular'
      ELSE 'New' END AS customer_segment,
    total_orders::BIGINT AS total_orders, total_sales, total_quantity_purchased, total_products::BIGINT AS total_products,
    last_order_date,
    (12 * (year(CURRENT_DATE) - year(last_order_date)) + month(CURRENT_DATE) - month(last_order_date))::INTEGER AS recency,
    lifespan AS customer_lifespan,
    CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // nullif(total_orders, 0) END::BIGINT AS average_order_value,
    CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // nullif(lifespan, 0) END::BIGINT AS avg_monthly_spend
  FROM rc_rows),
rp_totals AS (
  SELECT product_key, sum(sales_amount)::BIGINT AS sales, count(DISTINCT order_number) AS orders,
    sum(quantity)::BIGINT AS total_quantity_sold, count(DISTINCT customer_key) AS total_customers,
    avg(CASE WHEN quantity IS NOT NULL AND quantity != 0 AND sales_amount IS NOT NULL
             THEN sales_amount::DECIMAL(20, 0) / quantity::DECIMAL(10, 0) END) AS unit_price,
    min(order_date) AS first_order, max(order_date) AS last_order_date
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY product_key),
rp_rows AS (
  SELECT t.*, p.product_name, p.category, p.subcategory, p.cost,
    (12 * (year(t.last_order_date) - year(t.first_order)) + month(t.last_order_date) - month(t.first_order))::INTEGER AS lifespan
  FROM rp_totals t LEFT JOIN dim_products p ON t.product_key = p.product_key),
report_products AS (
  SELECT product_key, product_name, category, subcategory, cost, last_order_date,
    CASE WHEN sales > 50000 THEN 'High-Performer' WHEN sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segments,
    total_quantity_sold, total_customers::BIGINT AS total_customers,
    round(unit_price, 1)::DOUBLE AS average_selling_price,
    lifespan AS customer_lifespan_with_website,
    (12 * (year(CURRENT_DATE) - year(last_order_date)) + month(CURRENT_DATE) - month(last_order_date))::INTEGER AS recency,
    CASE WHEN orders = 0 THEN 0 ELSE sales // nullif(orders, 0) END::BIGINT AS average_order_revenue,
    CASE WHEN lifespan = 0 THEN 0 ELSE sales // nullif(lifespan, 0) END::BIGINT AS average_monthly_revenue
  FROM rp_rows),
dated AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


DIM_CUSTOMERS_SQL = _q("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _q("SELECT * FROM dim_products")
FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
REPORT_CUSTOMERS_SQL = _q("SELECT * FROM report_customers")
REPORT_PRODUCTS_SQL = _q("SELECT * FROM report_products")

SALES_BY_DAY_SQL = _q("SELECT order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated GROUP BY 1")
_THREE = "sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key)::BIGINT AS total_customers, sum(quantity)::BIGINT AS total_quantity"
SALES_BY_YEAR_SQL = _q(f"SELECT year(order_date)::INTEGER AS order_year, {_THREE} FROM dated GROUP BY 1")
SEASONALITY_BY_MONTH_SQL = _q(f"SELECT month(order_date)::INTEGER AS order_month, {_THREE} FROM dated GROUP BY 1")
SALES_BY_YEAR_MONTH_SQL = _q(
    f"SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month, {_THREE} FROM dated GROUP BY 1, 2"
)
SALES_BY_MONTH_SQL = _q(f"SELECT date_trunc('month', order_date)::DATE AS order_month, {_THREE} FROM dated GROUP BY 1")
SALES_BY_MONTH_LABEL_SQL = _q(f"SELECT strftime(order_date, '%Y-%b') AS order_date, {_THREE} FROM dated GROUP BY 1 ORDER BY 1")
NEW_CUSTOMERS_BY_YEAR_SQL = _q(
    "SELECT date_trunc('year', create_date)::DATE AS create_year, count(customer_key)::BIGINT AS total_customer "
    "FROM dim_customers GROUP BY 1"
)
RUNNING_TOTAL_MONTHLY_SQL = _q(
    "SELECT order_date, total_sales, sum(total_sales) OVER (ORDER BY order_date)::BIGINT AS running_total_sales FROM "
    "(SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated GROUP BY 1) m"
)
RUNNING_TOTAL_YEARLY_RESET_SQL = _q(
    "SELECT order_date, total_sales, sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date)::BIGINT "
    "AS running_total_sales FROM "
    "(SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated GROUP BY 1) m"
)
RUNNING_AVERAGE_PRICE_SQL = _q(
    "SELECT order_date, total_sales, sum(total_sales) OVER (ORDER BY order_date)::BIGINT AS running_total_sales, "
    "(sum(avg_price) OVER (ORDER BY order_date) // count(avg_price) OVER (ORDER BY order_date))::BIGINT AS moving_average_price "
    "FROM (SELECT date_trunc('year', order_date)::DATE AS order_date, sum(sales_amount)::BIGINT AS total_sales, "
    "sum(price)::BIGINT // nullif(count(price), 0) AS avg_price FROM dated GROUP BY 1) y"
)
RUNNING_TOTAL_BY_CATEGORY_SQL = _q(
    "SELECT category, order_month, total_sales, sum(total_sales) OVER (PARTITION BY category ORDER BY order_month)::BIGINT "
    "AS running_total_sales FROM (SELECT p.category, date_trunc('month', f.order_date)::DATE AS order_month, "
    "sum(f.sales_amount)::BIGINT AS total_sales FROM dated f LEFT JOIN dim_products p ON f.product_key = p.product_key "
    "GROUP BY 1, 2) m"
)
PRODUCT_YEARLY_PERFORMANCE_SQL = _q("""
SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
  CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
  py_sales, current_sales - py_sales AS diff_py,
  CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM (
  SELECT order_year, product_name, current_sales,
    (sum(current_sales) OVER (PARTITION BY product_name) // count(current_sales) OVER (PARTITION BY product_name))::BIGINT AS avg_sales,
    lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM (SELECT year(f.order_date)::INTEGER AS order_year, p.product_name, sum(f.sales_amount)::BIGINT AS current_sales
        FROM dated f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2) y) z
""")
PRODUCT_MONTH_OVER_MONTH_SQL = _q("""
SELECT order_month, product_name, current_sales, pm_sales, current_sales - pm_sales AS diff_pm,
  CASE WHEN current_sales - pm_sales > 0 THEN 'Increase' WHEN current_sales - pm_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS pm_change
FROM (
  SELECT order_month, product_name, current_sales,
    lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_month) AS pm_sales
  FROM (SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.product_name, sum(f.sales_amount)::BIGINT AS current_sales
        FROM dated f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2) y) z
""")
SALES_MONTH_OVER_MONTH_SQL = _q("""
SELECT order_month, current_sales, pm_sales, current_sales - pm_sales AS diff_pm,
  CASE WHEN current_sales - pm_sales > 0 THEN 'Increase' WHEN current_sales - pm_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS pm_change
FROM (SELECT order_month, current_sales, lag(current_sales) OVER (ORDER BY order_month) AS pm_sales
      FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount)::BIGINT AS current_sales
            FROM dated GROUP BY 1) m) z
""")
CATEGORY_YEAR_OVER_YEAR_SQL = _q("""
SELECT category, order_year, current_sales, py_sales, current_sales - py_sales AS diff_py,
  CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM (
  SELECT category, order_year, current_sales,
    lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS py_sales
  FROM (SELECT p.category, year(f.order_date)::INTEGER AS order_year, sum(f.sales_amount)::BIGINT AS current_sales
        FROM dated f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2) y) z
""")
CATEGORY_SHARE_OF_SALES_SQL = _q("""
SELECT category, total_sales, overall_sales, (h / 100.0)::DOUBLE AS share,
  CASE WHEN h IS NULL THEN NULL ELSE
    (CASE WHEN h < 0 THEN '-' ELSE '' END) || (abs(h) // 100)::VARCHAR ||
    (CASE WHEN abs(h) % 100 = 0 THEN '' WHEN abs(h) % 10 = 0 THEN '.' || ((abs(h) % 100) // 10)::VARCHAR
          ELSE '.' || lpad((abs(h) % 100)::VARCHAR, 2, '0') END) || '%' END AS percentage_of_total
FROM (
  SELECT category, total_sales, overall_sales,
    (sign(total_sales) * sign(overall_sales) *
     ((abs(total_sales::HUGEINT * 10000) * 2 + abs(overall_sales)) // (abs(nullif(overall_sales, 0)) * 2)))::BIGINT AS h
  FROM (SELECT category, total_sales, sum(total_sales) OVER ()::BIGINT AS overall_sales
        FROM (SELECT p.category, sum(f.sales_amount)::BIGINT AS total_sales
              FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1) g) t) s
""")
DISTINCT_COUNTRIES_SQL = _q("SELECT DISTINCT country FROM dim_customers")
CATEGORY_HIERARCHY_SQL = _q(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"
)
ORDER_DATE_RANGE_SQL = _q(
    "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "(year(max(order_date)) - year(min(order_date)))::INTEGER AS order_range_years FROM fact_sales"
)
CUSTOMER_AGE_EXTREMES_SQL = _q(
    "SELECT min(birthdate) AS oldest_customer_birthdate, (year(CURRENT_DATE) - year(min(birthdate)))::INTEGER AS oldest_customer_age, "
    "max(birthdate) AS youngest_customer_birthdate, (year(CURRENT_DATE) - year(max(birthdate)))::INTEGER AS youngest_customer_age "
    "FROM dim_customers"
)
KPI_SUMMARY_SQL = _q("""
SELECT 'Total Sales' AS measure_name, sum(sales_amount)::BIGINT AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', sum(quantity)::BIGINT FROM fact_sales
UNION ALL SELECT 'Average Price', (sum(price)::BIGINT // nullif(count(price), 0))::BIGINT FROM fact_sales
UNION ALL SELECT 'Total No. of Orders', count(DISTINCT order_number)::BIGINT FROM fact_sales
UNION ALL SELECT 'Total No. of Products', count(product_name)::BIGINT FROM dim_products
UNION ALL SELECT 'Total No. of Customers', count(customer_key)::BIGINT FROM dim_customers
""")
CUSTOMERS_BY_COUNTRY_SQL = _q(
    "SELECT country, count(customer_key)::BIGINT AS total_customers FROM dim_customers GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
CUSTOMERS_BY_GENDER_SQL = _q(
    "SELECT gender, count(customer_key)::BIGINT AS total_customers FROM dim_customers GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
PRODUCTS_BY_CATEGORY_SQL = _q(
    "SELECT category, count(DISTINCT product_name)::BIGINT AS total_products FROM dim_products GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
AVG_COST_BY_CATEGORY_SQL = _q(
    "SELECT category, (sum(cost)::BIGINT // nullif(count(cost), 0))::BIGINT AS avg_cost FROM dim_products GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
REVENUE_BY_CATEGORY_SQL = _q(
    "SELECT p.category, sum(f.sales_amount)::BIGINT AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
REVENUE_BY_CUSTOMER_SQL = _q(
    "SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount)::BIGINT AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3 ORDER BY 4 DESC NULLS LAST, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST, 3 ASC NULLS FIRST"
)
ITEMS_BY_COUNTRY_SQL = _q(
    "SELECT c.country, sum(f.quantity)::BIGINT AS total_sold_items FROM fact_sales f "
    "LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST"
)
_BY_NAME = ("(SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue FROM fact_sales f "
            "LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1) g")
TOP_PRODUCTS_BY_REVENUE_SQL = _q(
    f"SELECT * FROM {_BY_NAME} ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"
)
BOTTOM_PRODUCTS_BY_REVENUE_SQL = _q(
    f"SELECT * FROM {_BY_NAME} ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5"
)
RANKED_TOP_PRODUCTS_SQL = _q(
    f"SELECT product_name, total_revenue, (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, "
    f"product_name ASC NULLS FIRST))::INTEGER AS rank_products FROM {_BY_NAME} "
    "ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"
)
COUNTRY_YEARLY_SALES_SQL = _q(
    "SELECT c.country, year(f.order_date)::INTEGER AS order_year, sum(f.sales_amount)::BIGINT AS total_sales, "
    "count(DISTINCT f.customer_key)::BIGINT AS total_customers, sum(f.quantity)::BIGINT AS total_quantity "
    "FROM dated f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"
)
ORDERING_CUSTOMERS_SQL = _q("SELECT count(DISTINCT customer_key)::BIGINT AS total_customers FROM fact_sales")
CUSTOMER_SEGMENTS_SQL = _q("""
SELECT customer_segment, count(customer_key)::BIGINT AS total_customers FROM (
  SELECT customer_key,
    CASE WHEN lifespan >= 12 AND sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND sales < 5000 THEN 'Regular' ELSE 'New' END
      AS customer_segment
  FROM (SELECT customer_key, sum(sales_amount)::BIGINT AS sales,
          12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS lifespan
        FROM fact_sales GROUP BY 1) t) s
GROUP BY 1
""")
PRODUCT_COST_BANDS_SQL = _q("""
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500' WHEN cost <= 1000 THEN '500-1000'
  ELSE 'Above 1000' END AS cost_range, count(*)::BIGINT AS total_product_count
FROM dim_products GROUP BY 1
""")
CUSTOMERS_BY_AGE_GROUP_SQL = _q(
    "SELECT age_group, customer_segment, count(*)::BIGINT AS customers, sum(total_sales)::BIGINT AS total_sales "
    "FROM report_customers GROUP BY 1, 2"
)
SEGMENT_REVENUE_BY_COUNTRY_SQL = _q(
    "SELECT r.customer_segment, c.country, count(*)::BIGINT AS customers, sum(r.total_sales)::BIGINT AS total_sales, "
    "sum(r.total_quantity_purchased)::BIGINT AS total_quantity FROM report_customers r "
    "LEFT JOIN dim_customers c ON r.customer_key = c.customer_key WHERE r.customer_key IS NOT NULL GROUP BY 1, 2"
)
SALES_WITH_VALID_PRODUCT_VERSION_SQL = _q(
    "SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id, "
    "s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, p.prd_id, p.cat_id, p.prd_cost AS version_cost "
    "FROM s_sales s LEFT JOIN s_prd p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt "
    "AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)"
)
GENDER_SOURCE_CONFLICTS_SQL = _q(
    "SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender, "
    "CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender, count(*)::BIGINT AS rows "
    "FROM s_cust c LEFT JOIN s_demo d ON c.cst_key = d.cid GROUP BY 1, 2, 3"
)
CUSTOMER_RECORD_HISTORY_SQL = _q("""
SELECT a.cst_id, a.records, a.distinct_records, a.first_create_date, a.last_create_date, trim(k.cst_lastname) AS kept_lastname
FROM (SELECT cst_id, count(*)::BIGINT AS records,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info x WHERE x.cst_id = o.cst_id) d)::BIGINT AS distinct_records,
        min(cdate) AS first_create_date, max(cdate) AS last_create_date
      FROM cust_dated o GROUP BY cst_id HAVING count(*) > 1) a
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cdate DESC NULLS LAST,
          cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
          cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn FROM cust_dated) t WHERE rn = 1) k
  ON a.cst_id = k.cst_id
""")
DUPLICATE_SALES_LINES_SQL = (
    "SELECT *, count(*)::BIGINT AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"
)
CHECK_PRIMARY_KEYS_SQL = (
    "SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*)::BIGINT AS row_count FROM crm_cust_info "
    "GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL "
    "UNION ALL SELECT 'crm_prd_info', prd_id, count(*)::BIGINT FROM crm_prd_info "
    "GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
CHECK_WHITESPACE_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows FROM {t} WHERE {c} != trim({c}) GROUP BY {c}"
    for t, c in [("crm_cust_info", "cst_key"), ("crm_cust_info", "cst_firstname"), ("crm_cust_info", "cst_lastname"),
                 ("crm_prd_info", "prd_nm"), ("erp_px_cat_g1v2", "cat"), ("erp_px_cat_g1v2", "subcat"),
                 ("erp_px_cat_g1v2", "maintenance")]
)
VALUE_DOMAINS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {col}::VARCHAR AS value, count(*)::BIGINT AS rows FROM {cte} GROUP BY {col}"
    for name, cte, col in [("crm_cust_info.cst_marital_status", "s_cust", "cst_marital_status"),
                           ("crm_cust_info.cst_gndr", "s_cust", "cst_gndr"),
                           ("crm_prd_info.prd_line", "s_prd", "prd_line"),
                           ("erp_cust_az12.gen", "s_demo", "gen"),
                           ("erp_loc_a101.cntry", "s_loc", "cntry"),
                           ("erp_px_cat_g1v2.maintenance", "s_cat", "maintenance")]
))
CHECK_PRODUCT_COST_SQL = _q("SELECT prd_id, prd_key, prd_cost FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL")
CHECK_VERSION_ORDER_SQL = _q("SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM s_prd WHERE prd_end_dt < prd_start_dt")
CHECK_SALES_DATE_ORDER_SQL = _q(
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales "
    "WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
CHECK_RAW_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, nullif({c}, 0) AS raw_value, count(*)::BIGINT AS rows FROM crm_sales_details "
    f"WHERE {c} <= 0 OR length({c}::VARCHAR) != 8 OR {c} > 20500101 OR {c} < 19000101 GROUP BY 2"
    for c in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
)
CHECK_SALES_MEASURES_SQL = _q(
    "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales WHERE sls_sales IS NULL OR sls_quantity IS NULL "
    "OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 "
    "OR sls_sales::BIGINT != sls_quantity::BIGINT * sls_price::BIGINT "
    "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"
)
CHECK_BIRTHDATES_SQL = _q(
    "SELECT DISTINCT bdate FROM s_demo WHERE bdate < DATE '1924-01-01' OR bdate > CURRENT_DATE"
)
CHECK_SURROGATE_KEYS_SQL = _q(
    "SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*)::BIGINT AS duplicate_count "
    "FROM dim_customers GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_products', product_key, count(*)::BIGINT FROM dim_products GROUP BY 2 HAVING count(*) > 1"
)
CHECK_JOIN_FANOUT_SQL = _q(
    "SELECT 'dim_customers' AS table_name, customer_id::VARCHAR AS key_value, count(*)::BIGINT AS row_count "
    "FROM dim_customers GROUP BY customer_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_products', product_number, count(*)::BIGINT FROM dim_products "
    "GROUP BY product_number HAVING count(*) > 1"
)
MISSING_VALUES_SQL = _q(" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {col} IS NULL{more})::BIGINT AS missing_rows, "
    f"count(*)::BIGINT AS total_rows FROM {cte}"
    for name, cte, col, more in [
        ("crm_cust_info.cst_marital_status", "s_cust", "cst_marital_status", " OR cst_marital_status = 'n/a'"),
        ("crm_cust_info.cst_gndr", "s_cust", "cst_gndr", " OR cst_gndr = 'n/a'"),
        ("crm_cust_info.cst_create_date", "s_cust", "cst_create_date", ""),
        ("crm_prd_info.prd_line", "s_prd", "prd_line", " OR prd_line = 'n/a'"),
        ("erp_cust_az12.bdate", "s_demo", "bdate", ""),
        ("erp_cust_az12.gen", "s_demo", "gen", " OR gen = 'n/a'"),
        ("erp_loc_a101.cntry", "s_loc", "cntry", " OR cntry = 'n/a'"),
    ]
))
MISSING_REFERENCES_SQL = _q(" UNION ALL ".join(
    f"SELECT '{name}' AS check_name, {ck}::VARCHAR AS missing_key, count(*)::BIGINT AS rows FROM {child} "
    f"WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY {ck}"
    for name, child, ck, parent, pk in [
        ("product_category", "s_prd", "cat_id", "s_cat", "id"),
        ("sales_product", "s_sales", "sls_prd_key", "s_prd", "prd_key"),
        ("sales_customer", "s_sales", "sls_cust_id", "s_cust", "cst_id"),
        ("demographics_customer", "s_demo", "cid", "s_cust", "cst_key"),
        ("location_customer", "s_loc", "cid", "s_cust", "cst_key"),
    ]
))
ORPHAN_FACTS_SQL = _q("""
SELECT order_number, product_key, customer_key, order_date, sales_amount,
  CASE WHEN NOT hp AND NOT hc THEN 'both' WHEN NOT hp THEN 'product' ELSE 'customer' END AS missing
FROM (SELECT f.*, f.product_key IN (SELECT product_key FROM dim_products) IS TRUE AS hp,
        f.customer_key IN (SELECT customer_key FROM dim_customers) IS TRUE AS hc FROM fact_sales f) t
WHERE NOT hp OR NOT hc
""")
ORPHAN_SALES_BY_REASON_SQL = _q("""
, causes AS (
  SELECT s.sls_sales, s.sls_prd_key, s.sls_cust_id,
    CASE WHEN s.sls_prd_key IS NULL THEN 'null'
      WHEN EXISTS (SELECT 1 FROM s_prd p WHERE p.prd_key = s.sls_prd_key AND p.prd_end_dt IS NULL) THEN NULL
      WHEN s.sls_prd_key <> trim(s.sls_prd_key) THEN 'padded'
      ELSE 'unknown' END AS product_cause,
    CASE WHEN s.sls_cust_id IS NULL THEN 'null'
      WHEN EXISTS (SELECT 1 FROM s_cust c WHERE c.cst_id = s.sls_cust_id) THEN NULL
      WHEN s.sls_cust_id < 0 THEN 'negative'
      ELSE 'unknown' END AS customer_cause
  FROM s_sales s),
failures AS (
  SELECT 'product' AS failing_key, product_cause AS reason, sls_prd_key AS key, sls_sales FROM causes
  WHERE product_cause IS NOT NULL
  UNION ALL
  SELECT 'customer', customer_cause, sls_cust_id::VARCHAR, sls_sales FROM causes WHERE customer_cause IS NOT NULL)
SELECT failing_key, reason, count(*)::BIGINT AS sales_lines, count(DISTINCT key)::BIGINT AS distinct_keys,
  sum(sls_sales)::BIGINT AS sales_amount
FROM failures GROUP BY failing_key, reason
""")
PREVIEW_CLEANSING_CHANGES_SQL = """
SELECT 'crm_cust_info.cst_marital_status' AS column_name, cst_marital_status AS raw_value,
  CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS clean_value,
  count(*)::BIGINT AS rows FROM crm_cust_info GROUP BY 2
UNION ALL SELECT 'crm_cust_info.cst_gndr', cst_gndr,
  CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END, count(*)::BIGINT
  FROM crm_cust_info GROUP BY 2
UNION ALL SELECT 'crm_prd_info.prd_line', prd_line,
  CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END, count(*)::BIGINT FROM crm_prd_info GROUP BY 2
UNION ALL SELECT 'erp_cust_az12.gen', gen,
  CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
    ELSE 'n/a' END, count(*)::BIGINT FROM erp_cust_az12 GROUP BY 2
UNION ALL SELECT 'erp_loc_a101.cntry', cntry,
  CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a' WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
    WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry) END, count(*)::BIGINT
  FROM erp_loc_a101 GROUP BY 2
"""
MEASURE_REPAIR_AUDIT_SQL = _q("""
SELECT (SELECT count(*) FROM crm_sales_details)::BIGINT AS total_lines,
  (SELECT count(*) FROM crm_sales_details WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
     OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
     OR sls_sales::BIGINT != sls_quantity::BIGINT * sls_price::BIGINT)::BIGINT AS failing_before,
  (SELECT count(*) FROM s_sales WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
     OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
     OR sls_sales::BIGINT != sls_quantity::BIGINT * sls_price::BIGINT)::BIGINT AS failing_after
""")
_TEXT_COLUMNS = [
    ("crm_cust_info", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]),
    ("crm_prd_info", ["prd_key", "prd_nm", "prd_line"]),
    ("crm_sales_details", ["sls_ord_num", "sls_prd_key"]),
    ("erp_cust_az12", ["cid", "gen"]),
    ("erp_loc_a101", ["cid", "cntry"]),
    ("erp_px_cat_g1v2", ["id", "cat", "subcat", "maintenance"]),
]
TEXT_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > 50)::BIGINT AS violations, "
    f"max(length({c}))::INTEGER AS max_length FROM {t}"
    for t, cols in _TEXT_COLUMNS for c in cols
)
def _profile_text(col: str, type_name: str) -> str:
    if type_name.startswith("timestamp"):
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    if type_name == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    return f"{col}::VARCHAR"


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count, "
    f"count(DISTINCT {f.name})::BIGINT AS distinct_count, "
    f"{_profile_text(f'min({f.name})', f.dataType.simpleString())} AS min_value, "
    f"{_profile_text(f'max({f.name})', f.dataType.simpleString())} AS max_value FROM {t}"
    for t, schema in BRONZE_SCHEMAS.items() for i, f in enumerate(schema.fields)
)
RETYPE_CREATE_DATE_SQL = (
    "SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, "
    "CASE WHEN regexp_full_match(trim(cst_create_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(trim(cst_create_date), '%Y-%m-%d')::DATE END AS cst_create_date FROM crm_cust_info"
)
PURGE_NULL_CUSTOMER_IDS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
READ_SOURCE_CSV_SQL = (
    "SELECT cst_id, nullif(cst_key, '') AS cst_key, nullif(cst_firstname, '') AS cst_firstname, "
    "nullif(cst_lastname, '') AS cst_lastname, nullif(cst_marital_status, '') AS cst_marital_status, "
    "nullif(cst_gndr, '') AS cst_gndr, nullif(cst_create_date, '') AS cst_create_date FROM crm_cust_info"
)
STREAM_SALES_BY_DAY_SQL = _q(
    "SELECT sls_order_dt AS order_date, count(*)::BIGINT AS lines, sum(sls_sales)::BIGINT AS total_sales, "
    "sum(sls_quantity)::BIGINT AS total_quantity FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"
)
_GOLD_COUNTS = (
    "SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers)::BIGINT AS rows_loaded "
    "UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)::BIGINT "
    "UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)::BIGINT "
    "UNION ALL SELECT 'report_customers', (SELECT count(*) FROM report_customers)::BIGINT "
    "UNION ALL SELECT 'report_products', (SELECT count(*) FROM report_products)::BIGINT"
)
BUILD_GOLD_SQL = _q(_GOLD_COUNTS)
_LAYER_COUNTS = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n"
     for t in ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]]
    + [f"SELECT 'silver', '{t}', (SELECT count(*) FROM {cte})::BIGINT"
       for t, cte in [("crm_cust_info", "s_cust"), ("crm_prd_info", "s_prd"), ("crm_sales_details", "s_sales"),
                      ("erp_cust_az12", "s_demo"), ("erp_loc_a101", "s_loc"), ("erp_px_cat_g1v2", "s_cat")]]
    + [f"SELECT 'gold', '{t}', (SELECT count(*) FROM {t})::BIGINT"
       for t in ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"]]
)
WAREHOUSE_REFRESH_SQL = _q(f"SELECT layer, table_name, n AS rows_loaded FROM ({_LAYER_COUNTS}) c")
TABLE_INVENTORY_SQL = _q(f"SELECT layer, table_name, n AS row_count FROM ({_LAYER_COUNTS}) c")
RUN_SILVER_CHECKS_SQL = _q("""
SELECT 'cust_id_key' AS check_name, (SELECT count(*) FROM (SELECT cst_id FROM s_cust GROUP BY cst_id
   HAVING count(*) > 1 OR cst_id IS NULL) g)::BIGINT AS violations
UNION ALL SELECT 'cust_key_spaces', (SELECT count(*) FROM s_cust WHERE cst_key != trim(cst_key))::BIGINT
UNION ALL SELECT 'prd_id_key', (SELECT count(*) FROM (SELECT prd_id FROM s_prd GROUP BY prd_id
   HAVING count(*) > 1 OR prd_id IS NULL) g)::BIGINT
UNION ALL SELECT 'prd_nm_spaces', (SELECT count(*) FROM s_prd WHERE prd_nm != trim(prd_nm))::BIGINT
UNION ALL SELECT 'prd_cost_invalid', (SELECT count(*) FROM s_prd WHERE prd_cost IS NULL OR prd_cost < 0)::BIGINT
UNION ALL SELECT 'prd_end_before_start', (SELECT count(*) FROM s_prd WHERE prd_end_dt < prd_start_dt)::BIGINT
UNION ALL SELECT 'raw_due_date_invalid', (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt <= 0
   OR length(sls_due_dt::VARCHAR) != 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101)::BIGINT
UNION ALL SELECT 'sales_date_order', (SELECT count(*) FROM s_sales WHERE sls_order_dt > sls_ship_dt
   OR sls_order_dt > sls_due_dt)::BIGINT
UNION ALL SELECT 'sales_measures', (SELECT count(*) FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
   WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR sls_sales::BIGINT != sls_quantity::BIGINT * sls_price::BIGINT) d)::BIGINT
UNION ALL SELECT 'birthdate_range', (SELECT count(DISTINCT bdate) FROM s_demo WHERE bdate < DATE '1924-01-01'
   OR bdate > CURRENT_DATE)::BIGINT
UNION ALL SELECT 'category_spaces', (SELECT count(*) FROM s_cat WHERE cat != trim(cat) OR subcat != trim(subcat)
   OR maintenance != trim(maintenance))::BIGINT
""")
RUN_GOLD_CHECKS_SQL = _q("""
SELECT 'customer_key_repeats' AS check_name, (SELECT count(*) FROM (SELECT customer_key FROM dim_customers
   GROUP BY 1 HAVING count(*) > 1) g)::BIGINT AS violations
UNION ALL SELECT 'product_key_repeats', (SELECT count(*) FROM (SELECT product_key FROM dim_products
   GROUP BY 1 HAVING count(*) > 1) g)::BIGINT
UNION ALL SELECT 'customer_fanout', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers
   GROUP BY 1 HAVING count(*) > 1) g)::BIGINT
UNION ALL SELECT 'product_fanout', (SELECT count(*) FROM (SELECT product_number FROM dim_products
   GROUP BY 1 HAVING count(*) > 1) g)::BIGINT
UNION ALL SELECT 'facts_missing_dimension', (SELECT count(*) FROM fact_sales f
   WHERE f.product_key IS NULL OR f.customer_key IS NULL
   OR f.product_key NOT IN (SELECT product_key FROM dim_products)
   OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers))::BIGINT
""")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
single AS (SELECT p, count(*)::BIGINT AS n FROM held GROUP BY 1),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*)::BIGINT AS orders_together
  FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.p = product_a JOIN single b ON b.p = product_b
"""
CUSTOMER_COHORT_RETENTION_SQL = _q("""
, buyers AS (SELECT *, year(order_date)::INTEGER AS y, min(year(order_date)) OVER (PARTITION BY customer_key)::INTEGER AS cohort
  FROM dated WHERE customer_key IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_key)::BIGINT AS n FROM buyers GROUP BY 1)
SELECT b.cohort AS cohort_year, y AS order_year, any_value(n) AS cohort_customers, count(DISTINCT customer_key)::BIGINT AS active_customers,
  count(DISTINCT customer_key)::DOUBLE / any_value(n) AS retention, sum(sales_amount)::BIGINT AS total_sales
FROM buyers b JOIN sizes s ON b.cohort = s.cohort GROUP BY 1, 2
""")
CUSTOMER_RFM_SCORES_SQL = _q("""
, totals AS (SELECT customer_key, max(order_date) AS last_order_date, count(DISTINCT order_number)::BIGINT AS total_orders,
  sum(sales_amount)::BIGINT AS total_sales FROM dated WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY total_orders NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM totals
""")
CUSTOMER_REPORT_DISTINCT_ORDERS_SQL = _q("""
SELECT r.* REPLACE (n AS total_orders, (CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // n END)::BIGINT AS average_order_value)
FROM report_customers r JOIN (SELECT customer_key AS k, count(DISTINCT order_number)::BIGINT AS n FROM dated GROUP BY 1) o
  ON r.customer_key IS NOT DISTINCT FROM o.k
""")
RUNNING_TOTAL_RESET_LITERAL_SQL = _q("""
SELECT order_date, total_sales, sum(total_sales) OVER (PARTITION BY order_date ORDER BY order_date)::BIGINT AS running_total_sales
FROM (SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated GROUP BY 1) m
""")
PRODUCT_YEARLY_PROFIT_SQL = _q("""
SELECT p.cat_id AS category_id, s.sls_prd_key AS product_number, year(s.sls_order_dt)::INTEGER AS order_year,
  sum(s.sls_sales)::BIGINT AS total_sales, sum(s.sls_quantity)::BIGINT AS total_quantity,
  sum(s.sls_quantity::BIGINT * p.prd_cost)::BIGINT AS total_cost,
  (sum(s.sls_sales) - sum(s.sls_quantity::BIGINT * p.prd_cost))::BIGINT AS gross_profit
FROM s_sales s LEFT JOIN s_prd p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
  AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
WHERE s.sls_order_dt IS NOT NULL AND s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL GROUP BY 1, 2, 3
""")
RECONCILE_SALES_LAYERS_SQL = _q("""
, raw_years AS (SELECT year(CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') END)::INTEGER AS y,
  sum(sls_sales)::BIGINT AS amount FROM crm_sales_details GROUP BY 1),
silver_years AS (SELECT year(sls_order_dt)::INTEGER AS y, count(*)::BIGINT AS lines, sum(sls_sales)::BIGINT AS amount FROM s_sales GROUP BY 1),
fact_years AS (SELECT year(order_date)::INTEGER AS y, count(*)::BIGINT AS lines, sum(sales_amount)::BIGINT AS amount FROM fact_sales GROUP BY 1)
SELECT s.y AS order_year, s.lines AS silver_lines, f.lines AS fact_lines, coalesce(r.amount, 0) AS raw_amount, coalesce(s.amount, 0) AS silver_amount,
  coalesce(f.amount, 0) AS fact_amount, coalesce(s.amount, 0) - coalesce(r.amount, 0) AS repair_difference,
  coalesce(f.amount, 0) - coalesce(s.amount, 0) AS fanout_difference
FROM silver_years s JOIN raw_years r ON s.y IS NOT DISTINCT FROM r.y JOIN fact_years f ON s.y IS NOT DISTINCT FROM f.y
""")
SALES_CUBE_SQL = _q("""
, lines AS (SELECT year(f.order_date)::INTEGER AS order_year, c.country, p.category, f.* FROM dated f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT order_year, country, category, grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
  grouping(category) = 1 AS all_categories, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
  count(DISTINCT order_number)::BIGINT AS total_orders, count(DISTINCT customer_key)::BIGINT AS total_customers
FROM lines GROUP BY CUBE (order_year, country, category)
""")
QUARANTINE_SALES_LINES_SQL = _q("""
, judged AS (
  SELECT s.*, coalesce((r.sls_order_dt IS NOT NULL AND coalesce(s.sls_order_dt NOT BETWEEN '1900-01-01' AND '2050-01-01', true))
      OR (r.sls_ship_dt IS NOT NULL AND coalesce(s.sls_ship_dt NOT BETWEEN '1900-01-01' AND '2050-01-01', true))
      OR (r.sls_due_dt IS NOT NULL AND coalesce(s.sls_due_dt NOT BETWEEN '1900-01-01' AND '2050-01-01', true)), false) AS bad_date,
    coalesce(s.sls_order_dt > s.sls_ship_dt, false) OR coalesce(s.sls_order_dt > s.sls_due_dt, false) AS bad_date_order,
    s.sls_sales IS NULL OR s.sls_quantity IS NULL OR s.sls_price IS NULL OR s.sls_sales <= 0 OR s.sls_quantity <= 0 OR s.sls_price <= 0
      OR s.sls_sales::BIGINT != s.sls_quantity::BIGINT * s.sls_price::BIGINT AS bad_measures,
    s.sls_prd_key IS NULL OR s.sls_prd_key NOT IN (SELECT prd_key FROM s_prd WHERE prd_key IS NOT NULL) AS no_product,
    s.sls_cust_id IS NULL OR s.sls_cust_id NOT IN (SELECT cst_id FROM s_cust) AS no_customer
  FROM (SELECT *, row_number() OVER () AS n FROM s_sales) s JOIN (SELECT *, row_number() OVER () AS n FROM crm_sales_details) r ON s.n = r.n)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id, sls_order_dt AS order_date,
  sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price, bad_date, bad_date_order, bad_measures, no_product, no_customer
FROM judged WHERE bad_date OR bad_date_order OR bad_measures OR no_product OR no_customer
""")


def reference_sql() -> dict[str, str]:
    """Query name to its reference statement."""
    return {
        "dim_customers": DIM_CUSTOMERS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "fact_sales": FACT_SALES_SQL,
        "report_customers": REPORT_CUSTOMERS_SQL,
        "report_products": REPORT_PRODUCTS_SQL,
        "sales_by_day": SALES_BY_DAY_SQL,
        "sales_by_year": SALES_BY_YEAR_SQL,
        "seasonality_by_month": SEASONALITY_BY_MONTH_SQL,
        "sales_by_year_month": SALES_BY_YEAR_MONTH_SQL,
        "sales_by_month": SALES_BY_MONTH_SQL,
        "sales_by_month_label": SALES_BY_MONTH_LABEL_SQL,
        "new_customers_by_year": NEW_CUSTOMERS_BY_YEAR_SQL,
        "running_total_monthly": RUNNING_TOTAL_MONTHLY_SQL,
        "running_total_yearly_reset": RUNNING_TOTAL_YEARLY_RESET_SQL,
        "running_average_price": RUNNING_AVERAGE_PRICE_SQL,
        "running_total_by_category": RUNNING_TOTAL_BY_CATEGORY_SQL,
        "product_yearly_performance": PRODUCT_YEARLY_PERFORMANCE_SQL,
        "product_month_over_month": PRODUCT_MONTH_OVER_MONTH_SQL,
        "category_year_over_year": CATEGORY_YEAR_OVER_YEAR_SQL,
        "sales_month_over_month": SALES_MONTH_OVER_MONTH_SQL,
        "category_share_of_sales": CATEGORY_SHARE_OF_SALES_SQL,
        "distinct_countries": DISTINCT_COUNTRIES_SQL,
        "category_hierarchy": CATEGORY_HIERARCHY_SQL,
        "order_date_range": ORDER_DATE_RANGE_SQL,
        "customer_age_extremes": CUSTOMER_AGE_EXTREMES_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
        "customers_by_gender": CUSTOMERS_BY_GENDER_SQL,
        "products_by_category": PRODUCTS_BY_CATEGORY_SQL,
        "avg_cost_by_category": AVG_COST_BY_CATEGORY_SQL,
        "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
        "revenue_by_customer": REVENUE_BY_CUSTOMER_SQL,
        "items_by_country": ITEMS_BY_COUNTRY_SQL,
        "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
        "bottom_products_by_revenue": BOTTOM_PRODUCTS_BY_REVENUE_SQL,
        "ranked_top_products": RANKED_TOP_PRODUCTS_SQL,
        "country_yearly_sales": COUNTRY_YEARLY_SALES_SQL,
        "ordering_customers": ORDERING_CUSTOMERS_SQL,
        "customer_segments": CUSTOMER_SEGMENTS_SQL,
        "product_cost_bands": PRODUCT_COST_BANDS_SQL,
        "customers_by_age_group": CUSTOMERS_BY_AGE_GROUP_SQL,
        "segment_revenue_by_country": SEGMENT_REVENUE_BY_COUNTRY_SQL,
        "sales_with_valid_product_version": SALES_WITH_VALID_PRODUCT_VERSION_SQL,
        "gender_source_conflicts": GENDER_SOURCE_CONFLICTS_SQL,
        "customer_record_history": CUSTOMER_RECORD_HISTORY_SQL,
        "duplicate_sales_lines": DUPLICATE_SALES_LINES_SQL,
        "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
        "check_whitespace": CHECK_WHITESPACE_SQL,
        "value_domains": VALUE_DOMAINS_SQL,
        "check_product_cost": CHECK_PRODUCT_COST_SQL,
        "check_version_order": CHECK_VERSION_ORDER_SQL,
        "check_sales_date_order": CHECK_SALES_DATE_ORDER_SQL,
        "check_raw_dates": CHECK_RAW_DATES_SQL,
        "check_sales_measures": CHECK_SALES_MEASURES_SQL,
        "check_birthdates": CHECK_BIRTHDATES_SQL,
        "check_surrogate_keys": CHECK_SURROGATE_KEYS_SQL,
        "check_join_fanout": CHECK_JOIN_FANOUT_SQL,
        "missing_values": MISSING_VALUES_SQL,
        "missing_references": MISSING_REFERENCES_SQL,
        "orphan_facts": ORPHAN_FACTS_SQL,
        "orphan_sales_by_reason": ORPHAN_SALES_BY_REASON_SQL,
        "preview_cleansing_changes": PREVIEW_CLEANSING_CHANGES_SQL,
        "measure_repair_audit": MEASURE_REPAIR_AUDIT_SQL,
        "text_length_violations": TEXT_LENGTH_VIOLATIONS_SQL,
        "retype_create_date": RETYPE_CREATE_DATE_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "purge_null_customer_ids": PURGE_NULL_CUSTOMER_IDS_SQL,
        "read_source_csv": READ_SOURCE_CSV_SQL,
        "stream_sales_by_day": STREAM_SALES_BY_DAY_SQL,
        "build_gold": BUILD_GOLD_SQL,
        "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
        "table_inventory": TABLE_INVENTORY_SQL,
        "run_silver_checks": RUN_SILVER_CHECKS_SQL,
        "run_gold_checks": RUN_GOLD_CHECKS_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
        "customer_report_distinct_orders": CUSTOMER_REPORT_DISTINCT_ORDERS_SQL,
        "running_total_reset_literal": RUNNING_TOTAL_RESET_LITERAL_SQL,
        "product_yearly_profit": PRODUCT_YEARLY_PROFIT_SQL,
        "reconcile_sales_layers": RECONCILE_SALES_LAYERS_SQL,
        "sales_cube": SALES_CUBE_SQL,
        "quarantine_sales_lines": QUARANTINE_SALES_LINES_SQL,
        "stream_sales_to_fact": FACT_SALES_SQL,
    }
