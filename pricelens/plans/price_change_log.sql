-- Changes of each source's daily minimum price against its previous recorded day.
select kodpost, product_id, dateprice, prev_dateprice, prev_price, price from (
  select kodpost, product_id, dateprice, price,
    lag(dateprice) over w as prev_dateprice, lag(price) over w as prev_price
  from prices_storage where price is not null
  window w as (partition by kodpost, product_id order by dateprice))
where prev_dateprice is not null and price <> prev_price
